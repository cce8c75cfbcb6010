WITH cuts AS (
    SELECT close_date, (SELECT min(event_id) FROM ticks WHERE event_time > close_time) AS cut
    FROM (SELECT DISTINCT close_date, close_time FROM closes)
), first_closes AS (
    SELECT currency_pair, close_date, arg_max(rate, (event_time, event_id)) AS first_rate
    FROM closing_ticks JOIN cuts USING (close_date)
    WHERE cut IS NULL OR event_id < cut
    GROUP BY ALL
)
SELECT currency_pair, close_date, first_rate, close_rate AS final_rate, event_id
FROM closes LEFT JOIN first_closes USING (currency_pair, close_date)
WHERE first_rate IS DISTINCT FROM close_rate
