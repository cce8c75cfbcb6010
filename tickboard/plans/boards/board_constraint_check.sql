SELECT ccy_couple, 'rate_too_large' AS rule_name, rate, change FROM report
WHERE abs(rate) > 99999.99999
UNION ALL
SELECT ccy_couple, 'change_too_long', rate, change FROM report WHERE length(change) > 10
UNION ALL
SELECT ccy_couple, 'pair_too_long', rate, change FROM report WHERE length(ccy_couple) > 10
