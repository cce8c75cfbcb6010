WITH markets(market, zone_name, closes_at) AS (
    VALUES ('new_york', 'America/New_York', TIME '17:00'),
        ('london', 'Europe/London', TIME '16:00'),
        ('tokyo', 'Asia/Tokyo', TIME '15:00')
), dates AS (
    SELECT *, (SELECT epoch_ms(anchor_time)::DATE FROM anchor) - unnest(range(-1, 7))::INT AS day
    FROM markets
), last_closes AS (
    SELECT market, max(close_time) AS close_time
    FROM (SELECT *, epoch_ms(timezone(zone_name, day + closes_at)) AS close_time FROM dates)
    WHERE isodow(day) <= 5 AND close_time < (SELECT anchor_time FROM anchor)
    GROUP BY market
), asked AS (
    SELECT *, unnest((SELECT list(last_closes) FROM last_closes), recursive := true)
    FROM current_rates
), rates AS (
    SELECT *, (
        SELECT arg_max(rate, (event_time, event_id)) FROM usable
        WHERE usable.currency_pair = asked.currency_pair
            AND event_time BETWEEN close_time - 30000 AND close_time
    ) AS yesterday_rate
    FROM asked
)
SELECT market, currency_pair AS ccy_couple, round(current_rate, 5)::DECIMAL(16, 5) AS rate,
    coalesce($change_pct || '%', 'N/A') AS change, close_time
FROM rates
