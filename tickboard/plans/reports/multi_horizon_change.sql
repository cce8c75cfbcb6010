WITH asked AS (
    SELECT *, unnest([60000, 3600000, 86400000, 604800000])::BIGINT AS horizon_ms,
        (SELECT anchor_time FROM anchor) AS anchor_time
    FROM current_rates
), past AS (
    SELECT asked.currency_pair, horizon_ms, current_rate,
        arg_max(rate, (event_time, event_id)) AS past_rate, max(event_time) AS past_time
    FROM asked LEFT JOIN usable
        ON usable.currency_pair = asked.currency_pair AND event_time <= anchor_time - horizon_ms
    GROUP BY ALL
)
SELECT *, 100 * (current_rate - past_rate)::DOUBLE / past_rate::DOUBLE AS change_pct FROM past
