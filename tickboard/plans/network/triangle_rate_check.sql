WITH exact AS (
    SELECT *, (rate::DECIMAL(38, 10) * 10000000000)::HUGEINT AS units FROM live_quotes
), checks AS (
    SELECT ab.base AS ccy_a, bc.base AS ccy_b, bc.counter AS ccy_c,
        epoch_ms(ab.grid_time)::DATE AS check_date,
        ab.rate::DOUBLE * bc.rate::DOUBLE / ac.rate::DOUBLE AS ratio,
        TRY(ab.units * bc.units) BETWEEN ac.units * 9990000000 AND ac.units * 10010000000 AS agrees
    FROM exact AS ab
    JOIN exact AS bc ON bc.grid_time = ab.grid_time AND bc.base = ab.counter
    JOIN exact AS ac
        ON ac.grid_time = ab.grid_time AND ac.base = ab.base AND ac.counter = bc.counter
)
SELECT ccy_a, ccy_b, ccy_c, check_date, count(*) AS n_checks,
    count(*) FILTER (agrees IS NOT TRUE) AS n_breaches,
    min(ratio) AS low_ratio, max(ratio) AS high_ratio
FROM checks
GROUP BY ALL
