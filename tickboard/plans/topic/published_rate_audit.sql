WITH instants AS (
    SELECT currency_pair, event_time, max(event_id) AS event_id, arg_max(rate, event_id) AS rate
    FROM usable
    GROUP BY ALL
), sent AS (
    SELECT *, epoch_ms(date_trunc('millisecond', timezone('UTC', sent_at))) AS sent_time
    FROM valid_messages
)
SELECT msg_offset, ccy_couple, sent.rate AS published_rate, event_id, instants.rate AS tick_rate,
    sent_time - event_time AS age_ms, coalesce(age_ms > 30000, true) AS is_stale
FROM sent ASOF LEFT JOIN instants ON ccy_couple = currency_pair AND sent_time >= event_time
