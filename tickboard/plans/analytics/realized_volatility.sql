WITH moves AS (
    SELECT currency_pair, epoch_ms(minute_start)::DATE AS event_date, ln(level / lag(level) OVER (
        PARTITION BY currency_pair, event_date ORDER BY minute_start)) AS log_return
    FROM minute_levels
)
SELECT currency_pair, event_date, count(*) AS n_returns,
    sqrt(sum(log_return * log_return)) AS volatility, max(abs(log_return)) AS largest_move
FROM moves
WHERE log_return IS NOT NULL
GROUP BY ALL
