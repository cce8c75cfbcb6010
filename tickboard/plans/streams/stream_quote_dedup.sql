SELECT currency_pair, event_time, rate, min(event_id) AS event_id FROM usable GROUP BY ALL
