SELECT ccy_couple, h.rate AS hourly_rate, h.change AS hourly_change,
    m.rate AS minute_rate, m.change AS minute_change,
    CASE WHEN m.rate IS NULL THEN 'hourly_only'
        WHEN h.rate IS NULL THEN 'minute_only'
        WHEN h.rate = m.rate AND h.change = m.change THEN 'same'
        ELSE 'different' END AS agreement
FROM hourly_board AS h FULL JOIN minute_board AS m USING (ccy_couple)
