WITH instants AS (
    SELECT event_id, timezone('UTC', epoch_ms(
        CASE WHEN event_time >= epoch_ms(TIMESTAMP '1900-01-01')
            AND event_time < epoch_ms(TIMESTAMP '9999-01-01') THEN event_time END)) AS event_ts
    FROM ticks
)
SELECT *, timezone('America/New_York', event_ts) AS market_ts,
    market_ts::DATE + (market_ts::TIME > TIME '17:00')::INT AS trading_day,
    market_ts::TIME BETWEEN TIME '16:59:30' AND TIME '17:00' AS in_close_window
FROM instants
