WITH staged AS (
    SELECT 'recent_rates' AS view_name, * FROM ticks
    WHERE event_time >= (SELECT anchor_time FROM anchor) - 30000
    UNION ALL
    SELECT 'yesterday_rates', * FROM ticks WHERE event_time BETWEEN 1708466370000 AND 1708466400000
)
SELECT *, row_number() OVER (
    PARTITION BY view_name, currency_pair ORDER BY event_time DESC, event_id DESC) AS rn
FROM staged
WHERE rate <> 0
