SELECT * FROM ticks WHERE event_time BETWEEN 1708466370000 AND 1708466400000
