WITH marked AS (
    SELECT *, count(*) FILTER (rate <> 0) OVER history AS run_no,
        lag(rate) OVER history AS rate_before, lead(event_time) OVER history AS time_after
    FROM ticks
    WHERE event_time IS NOT NULL AND currency_pair IS NOT NULL AND rate IS NOT NULL
    WINDOW history AS (PARTITION BY currency_pair ORDER BY event_time, event_id)
)
SELECT first(event_id ORDER BY event_time, event_id) AS first_event_id, currency_pair,
    min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS n_ticks,
    first(rate_before ORDER BY event_time, event_id) AS fallback_rate,
    last(time_after ORDER BY event_time, event_id) AS recovered_time
FROM marked
WHERE rate = 0
GROUP BY currency_pair, run_no
