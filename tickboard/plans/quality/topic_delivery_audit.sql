WITH messages AS (
    SELECT msg_offset, count(*) AS deliveries,
        epoch_ms(date_trunc('millisecond', timezone('UTC', min(sent_at)))) AS sent_time
    FROM rate_messages
    GROUP BY msg_offset
), steps AS (
    SELECT *, sent_time - lag(sent_time) OVER (ORDER BY msg_offset) AS step FROM messages
)
SELECT floor(sent_time / 3600000)::BIGINT * 3600000 AS hour_start, count(*) AS n_messages,
    sum(deliveries - 1)::BIGINT AS n_redeliveries, count(*) FILTER (step < 0) AS n_clock_jumps,
    max(step) AS longest_wait_ms
FROM steps
GROUP BY hour_start
