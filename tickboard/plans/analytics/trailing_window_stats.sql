SELECT event_id, currency_pair, count(*) OVER recent AS n_ticks, min(rate) OVER recent AS low_rate,
    max(rate) OVER recent AS high_rate, avg(rate) OVER recent AS mean_rate
FROM positive
WINDOW recent AS (
    PARTITION BY currency_pair ORDER BY event_time RANGE BETWEEN 30000 PRECEDING AND CURRENT ROW)
