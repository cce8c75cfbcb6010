SELECT event_id, round(rate, 5)::DECIMAL(16, 5) AS rate FROM ticks
