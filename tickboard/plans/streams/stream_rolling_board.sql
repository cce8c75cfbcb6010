WITH matched AS (
    SELECT newest_ticks.currency_pair, event_time, close_date, rate AS current_rate,
        close_rate AS yesterday_rate
    FROM newest_ticks ASOF LEFT JOIN closes
        ON newest_ticks.currency_pair = closes.currency_pair AND event_time > close_time
)
SELECT currency_pair AS ccy_couple, round(current_rate, 5)::DECIMAL(16, 5) AS rate,
    coalesce($change_pct || '%', 'N/A') AS change, event_time, close_date
FROM matched
