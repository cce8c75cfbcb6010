WITH runs AS (
    SELECT ceil(event_time / 60000)::BIGINT * 60000 AS run_time, max(event_time) AS anchor_time
    FROM ticks
    GROUP BY run_time
    HAVING run_time >= 1708466400000
), rates AS (
    SELECT run_time, currency_pair, arg_max(rate, (event_time, event_id)) AS current_rate
    FROM runs JOIN usable ON event_time BETWEEN anchor_time - 30000 AND anchor_time
    GROUP BY ALL
), upserts AS (
    SELECT currency_pair AS ccy_couple, run_time AS valid_from,
        round(current_rate, 5)::DECIMAL(16, 5) AS rate, $change_pct || '%' AS change
    FROM rates JOIN baselines USING (currency_pair)
), versions AS (
    SELECT * FROM upserts
    QUALIFY (rate, change) IS DISTINCT FROM
        lag((rate, change)) OVER (PARTITION BY ccy_couple ORDER BY valid_from)
)
SELECT ccy_couple, valid_from,
    lead(valid_from) OVER (PARTITION BY ccy_couple ORDER BY valid_from) AS valid_to, rate, change
FROM versions
