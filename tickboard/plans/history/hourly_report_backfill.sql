WITH anchors AS (
    SELECT ceil(event_time / 3600000)::BIGINT * 3600000 AS run_time, max(event_time) AS anchor_time
    FROM ticks
    WHERE event_time IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT run_time, anchor_time, max(day) AS close_date
    FROM (SELECT *, epoch_ms(anchor_time)::DATE - unnest(range(7))::INT AS day FROM anchors)
    WHERE isodow(day) <= 5
        AND epoch_ms(timezone('America/New_York', day + TIME '17:00')) < anchor_time
    GROUP BY ALL
), rates AS (
    SELECT run_time, close_date, currency_pair,
        arg_max(rate, (event_time, event_id)) AS current_rate
    FROM runs JOIN usable ON event_time BETWEEN anchor_time - 30000 AND anchor_time
    GROUP BY ALL
)
SELECT run_time, currency_pair AS ccy_couple, round(current_rate, 5)::DECIMAL(16, 5) AS rate,
    $change_pct || '%' AS change, close_date
FROM rates JOIN (SELECT *, close_rate AS yesterday_rate FROM closes)
    USING (currency_pair, close_date)
