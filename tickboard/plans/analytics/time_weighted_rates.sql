WITH spans AS (
    SELECT *, least(event_time + 30000, lead(event_time) OVER (
        PARTITION BY currency_pair ORDER BY event_time, event_id)) AS end_time
    FROM positive
), hours AS (
    SELECT *, (floor(event_time / 3600000)::BIGINT + unnest([0, 1])) * 3600000 AS hour_start
    FROM spans
), parts AS (
    SELECT *, least(end_time, hour_start + 3600000) - greatest(event_time, hour_start) AS weight
    FROM hours
)
SELECT currency_pair, hour_start, sum(weight)::BIGINT AS covered_ms,
    sum(weight * rate::DOUBLE) / sum(weight) AS mean_rate
FROM parts
WHERE weight > 0
GROUP BY ALL
