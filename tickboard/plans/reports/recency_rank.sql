SELECT *, row_number() OVER (
    PARTITION BY currency_pair ORDER BY event_time DESC NULLS LAST, event_id DESC) AS rn
FROM ticks
