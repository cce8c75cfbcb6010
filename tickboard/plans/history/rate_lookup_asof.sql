SELECT lookup_id, event_id, rate, lookup_time - event_time AS age_ms,
    round(amount::DECIMAL(38, 2) * rate, 2)::DECIMAL(26, 2) AS converted
FROM (SELECT DISTINCT * FROM rate_lookups) AS requests LEFT JOIN usable
    ON requests.currency_pair = usable.currency_pair
    AND event_time BETWEEN lookup_time - 30000 AND lookup_time
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY event_time DESC, event_id DESC) = 1
