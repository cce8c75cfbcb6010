SELECT lookup_id, event_id, rate, event_time - lookup_time AS wait_ms
FROM (SELECT DISTINCT * FROM rate_lookups) AS requests LEFT JOIN usable
    ON requests.currency_pair = usable.currency_pair
    AND event_time BETWEEN lookup_time AND lookup_time + 30000
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY event_time, event_id) = 1
