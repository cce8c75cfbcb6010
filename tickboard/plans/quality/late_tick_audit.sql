SELECT event_id, currency_pair, event_time,
    max(event_time) OVER (
        ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS anchor_time,
    anchor_time - event_time AS late_ms
FROM ticks
WHERE event_time IS NOT NULL
QUALIFY late_ms > 30000
