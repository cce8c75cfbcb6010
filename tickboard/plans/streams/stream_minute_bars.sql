SELECT currency_pair, floor(event_time / 60000)::BIGINT * 60000 AS bar_start,
    arg_min(rate, (event_time, event_id)) AS open_rate, max(rate) AS high_rate,
    min(rate) AS low_rate, arg_max(rate, (event_time, event_id)) AS close_rate, count(*) AS n_ticks
FROM usable
GROUP BY ALL
