SELECT *, anchor_time - event_time AS age_ms, anchor_time - event_time <= 30000 AS is_active
FROM (
    SELECT currency_pair, event_id, event_time, rate, (SELECT * FROM anchor) AS anchor_time
    FROM newest_ticks
)
