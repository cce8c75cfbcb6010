WITH news AS (
    SELECT ccy_couple, rate::DOUBLE AS rate, change
    FROM minute_board ANTI JOIN live_view USING (ccy_couple, change)
)
SELECT *, true AS from_board FROM news
UNION ALL
SELECT ccy_couple, rate, change, false FROM live_view ANTI JOIN news USING (ccy_couple)
