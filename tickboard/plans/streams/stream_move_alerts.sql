WITH banded AS (
    SELECT msg_offset, ccy_couple, change,
        CASE WHEN change[:-2]::DOUBLE >= 0.5 THEN 'up'
            WHEN change[:-2]::DOUBLE <= -0.5 THEN 'down'
            ELSE 'flat' END AS band
    FROM valid_messages
    WHERE regexp_full_match(change, '-?[0-9]+\.[0-9]{3}%')
)
SELECT *, lag(band, 1, 'flat') OVER (PARTITION BY ccy_couple ORDER BY msg_offset) AS previous_band
FROM banded
QUALIFY band <> previous_band
