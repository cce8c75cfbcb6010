SELECT event_id, timezone('UTC', epoch_ms(
    CASE WHEN event_time >= epoch_ms(TIMESTAMP '1900-01-01')
        AND event_time < epoch_ms(TIMESTAMP '9999-01-01') THEN event_time END)) AS event_ts
FROM ticks
