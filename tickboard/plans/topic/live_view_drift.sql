WITH compared AS (
    SELECT message.*, shown.rate AS shown, shown.msg_offset = message.msg_offset AS is_accepted
    FROM valid_messages AS message ASOF JOIN accepted_messages AS shown
        ON message.ccy_couple = shown.ccy_couple AND message.msg_offset >= shown.msg_offset
)
SELECT ccy_couple, count(*) FILTER (is_accepted) AS accepted,
    count(*) FILTER (NOT is_accepted AND rate = shown) AS redundant,
    count(*) FILTER (rate <> shown) AS hidden, max(abs(rate - shown)) AS max_drift,
    arg_max(shown, msg_offset) AS shown_rate, arg_max(rate, msg_offset) AS latest_rate
FROM compared
GROUP BY ccy_couple
