WITH silences AS (
    SELECT max(event_time) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS start_time,
        event_time AS end_time, end_time - start_time AS silent_ms
    FROM ticks
    WHERE event_time BETWEEN 100000000000 AND 4102444799999
    QUALIFY silent_ms > 300000
), days_before AS (
    SELECT *, epoch_ms(end_time)::DATE - unnest(range(7))::INT AS day,
        epoch_ms(timezone('America/New_York', day + TIME '17:00')) AS close_time
    FROM silences
)
SELECT start_time, end_time, silent_ms,
    bool_or(isodow(day) <= 5 AND start_time < close_time - 30000 AND close_time < end_time)
        AS misses_close
FROM days_before
GROUP BY ALL
