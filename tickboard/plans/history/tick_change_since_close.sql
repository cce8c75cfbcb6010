WITH matched AS (
    SELECT usable.event_id, usable.currency_pair, close_date, rate AS current_rate,
        close_rate AS yesterday_rate
    FROM usable ASOF LEFT JOIN closes
        ON usable.currency_pair = closes.currency_pair AND event_time > close_time
)
SELECT event_id, currency_pair, close_date, yesterday_rate AS close_rate,
    coalesce($change_pct || '%', 'N/A') AS change
FROM matched
