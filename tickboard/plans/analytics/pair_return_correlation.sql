SELECT a.currency_pair AS pair_a, b.currency_pair AS pair_b, count(*) AS n_hours,
    CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
        THEN round(corr(a.log_return, b.log_return), 9) END AS correlation
FROM hourly_returns AS a JOIN hourly_returns AS b
    ON a.hour_start = b.hour_start AND a.currency_pair < b.currency_pair
GROUP BY pair_a, pair_b
HAVING n_hours >= 3
