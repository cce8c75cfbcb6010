WITH extremes AS (
    SELECT *, max(level) OVER history AS peak, min(level) OVER history AS low
    FROM minute_levels
    WINDOW history AS (PARTITION BY currency_pair ORDER BY minute_start)
)
SELECT currency_pair, count(*) AS n_minutes, max(100 * (peak - level) / peak) AS drawdown_pct,
    max(100 * (level - low) / low) AS runup_pct
FROM extremes
GROUP BY currency_pair
