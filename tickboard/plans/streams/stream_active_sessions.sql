WITH gapped AS (
    SELECT *, event_time - lag(event_time) OVER (
        PARTITION BY currency_pair ORDER BY event_time, event_id) AS gap
    FROM usable
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30000) OVER (
        PARTITION BY currency_pair ORDER BY event_time, event_id) AS session_no
    FROM gapped
)
SELECT currency_pair, min(event_time) AS start_time, max(event_time) AS end_time,
    count(*) AS n_ticks, end_time < (SELECT anchor_time FROM anchor) - 30000 AS is_stale
FROM numbered
GROUP BY currency_pair, session_no
