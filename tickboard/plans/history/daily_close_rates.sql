SELECT currency_pair, close_date, close_rate, event_id, lag(close_date) OVER dates AS previous_date,
    100 * (close_rate - lag(close_rate) OVER dates)::DOUBLE / lag(close_rate) OVER dates
        AS change_pct
FROM closes
WINDOW dates AS (PARTITION BY currency_pair ORDER BY close_date)
