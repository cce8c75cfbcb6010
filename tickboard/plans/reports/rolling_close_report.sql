WITH dates AS (
    SELECT anchor_time, epoch_ms(anchor_time)::DATE - unnest(range(7))::INT AS close_date,
        epoch_ms(timezone('America/New_York', close_date + TIME '17:00')) AS close_time
    FROM anchor
), last_close AS (
    SELECT max(close_date) AS close_date, max(close_time) AS close_time
    FROM dates
    WHERE isodow(close_date) <= 5 AND close_time < anchor_time
), rates AS (
    SELECT currency_pair, close_date, close_rate AS yesterday_rate
    FROM closes JOIN last_close USING (close_date)
)
SELECT currency_pair AS ccy_couple, round(current_rate, 5)::DECIMAL(16, 5) AS rate,
    $change_pct || '%' AS change, close_date
FROM current_rates JOIN rates USING (currency_pair)
