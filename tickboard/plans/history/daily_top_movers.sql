WITH moves AS (
    SELECT close_date, currency_pair, $change_pct AS change_pct
    FROM (
        SELECT *, close_rate AS current_rate,
            lag(close_rate) OVER (PARTITION BY currency_pair ORDER BY close_date) AS yesterday_rate
        FROM closes
    )
)
SELECT close_date, CASE WHEN change_pct > 0 THEN 'up' ELSE 'down' END AS side,
    row_number() OVER (
        PARTITION BY close_date, change_pct > 0 ORDER BY abs(change_pct) DESC, currency_pair
    )::INT AS place,
    currency_pair, change_pct
FROM moves
WHERE change_pct <> 0
QUALIFY place <= 10
