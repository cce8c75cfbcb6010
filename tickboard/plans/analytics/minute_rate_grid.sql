WITH reached AS (
    SELECT *, (ceil(event_time / 60000)::BIGINT + unnest(range(6))) * 60000 AS grid_time FROM usable
)
SELECT currency_pair, grid_time, rate, grid_time - event_time AS age_ms,
    age_ms <= 30000 AS is_active
FROM reached
WHERE age_ms <= 300000 AND grid_time <= (SELECT anchor_time FROM anchor)
QUALIFY row_number() OVER (
    PARTITION BY currency_pair, grid_time ORDER BY event_time DESC, event_id DESC) = 1
