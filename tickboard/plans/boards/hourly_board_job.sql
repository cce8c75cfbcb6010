SELECT * FROM fitting_report
UNION ALL
SELECT * FROM hourly_board ANTI JOIN fitting_report USING (ccy_couple)
