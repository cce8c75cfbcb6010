WITH dated AS (
    SELECT *, epoch_ms(event_time)::DATE AS event_date FROM ticks
), gapped AS (
    SELECT *, CASE WHEN rate <> 0 THEN event_time - lag(event_time) OVER (
        PARTITION BY currency_pair, event_date, rate <> 0 ORDER BY event_time) END AS gap
    FROM dated
)
SELECT currency_pair, event_date, count(*) AS n_ticks, count(*) - count(rate) AS null_rates,
    count(*) FILTER (rate = 0) AS zero_rates, count(*) FILTER (rate < 0) AS negative_rates,
    count(*) - count(DISTINCT (event_time, rate)) AS resent, max(gap) AS longest_gap_ms
FROM gapped
GROUP BY currency_pair, event_date
