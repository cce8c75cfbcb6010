WITH accepted AS (
    SELECT * FROM valid_messages
    WHERE coalesce(msg_offset > (
        SELECT max(msg_offset) FROM rate_messages WHERE sent_at < TIMESTAMPTZ '2024-03-01 00:00:00Z'
    ), true)
    QUALIFY change IS DISTINCT FROM lag(change) OVER (PARTITION BY ccy_couple ORDER BY msg_offset)
)
SELECT ccy_couple, min(msg_offset) AS first_offset, count(*) AS updates,
    arg_max(rate, msg_offset) AS rate, arg_max(change, msg_offset) AS change
FROM accepted
GROUP BY ccy_couple
