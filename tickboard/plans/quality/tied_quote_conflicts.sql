SELECT currency_pair, event_time, count(*) AS n_ticks, count(DISTINCT rate) AS n_rates,
    min(rate) AS low_rate, max(rate) AS high_rate, max(event_id) AS winner_id,
    arg_max(rate, event_id) AS winner_rate
FROM usable
GROUP BY currency_pair, event_time
HAVING n_rates > 1
