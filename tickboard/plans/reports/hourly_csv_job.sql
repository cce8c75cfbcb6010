SELECT 'ccy_couple,rate,change' AS line_text, true AS is_header
UNION ALL
SELECT line_text, false FROM report_text
