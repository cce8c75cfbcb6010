SELECT * FROM ticks WHERE event_time >= (SELECT anchor_time FROM anchor) - 30000
