SELECT * FROM ticks
WHERE event_time IS NULL OR event_time >= (SELECT anchor_time FROM anchor) - 604800000
UNION ALL
SELECT * FROM usable
WHERE event_time < (SELECT anchor_time FROM anchor) - 604800000
QUALIFY row_number() OVER (
    PARTITION BY currency_pair, ceil(event_time / 60000)
    ORDER BY event_time DESC, event_id DESC) = 1
