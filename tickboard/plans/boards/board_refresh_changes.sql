SELECT ccy_couple,
    CASE WHEN report.rate IS NULL THEN 'retained'
        WHEN ccy_couple NOT IN (SELECT ccy_couple FROM fitting_report) THEN 'refused'
        WHEN board.rate IS NULL THEN 'inserted'
        WHEN board.rate = report.rate AND board.change = report.change THEN 'unchanged'
        ELSE 'updated' END AS outcome,
    board.rate AS old_rate, board.change AS old_change,
    report.rate AS new_rate, report.change AS new_change
FROM minute_board AS board FULL JOIN report USING (ccy_couple)
