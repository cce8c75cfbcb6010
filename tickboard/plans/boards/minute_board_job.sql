SELECT * FROM fitting_report
UNION ALL
SELECT * FROM minute_board ANTI JOIN baselines ON ccy_couple = currency_pair
