SELECT 1 AS poll_no, ccy_couple, rate::DOUBLE AS rate, change FROM minute_board
UNION ALL
SELECT 2, ccy_couple, rate::DOUBLE, change FROM refreshed_minute_board
