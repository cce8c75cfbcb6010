WITH local_ticks AS (
    SELECT *, timezone('America/New_York', timezone('UTC', epoch_ms(event_time))) AS local_time,
        local_time::DATE + (local_time::TIME > TIME '17:00')::INT AS trading_day
    FROM usable
), assigned AS (
    SELECT *, 'hour' AS grain, ceil(event_time / 3600000)::BIGINT * 3600000 AS bar_end
    FROM local_ticks
    UNION ALL
    SELECT *, 'day', epoch_ms(timezone('America/New_York', trading_day + TIME '17:00'))
    FROM local_ticks
)
SELECT grain, currency_pair, bar_end, arg_min(rate, (event_time, event_id)) AS open_rate,
    max(rate) AS high_rate, min(rate) AS low_rate,
    arg_max(rate, (event_time, event_id)) AS close_rate, count(*) AS n_ticks
FROM assigned
GROUP BY ALL
