SELECT ccy_couple AS key, ccy_couple, rate::DOUBLE AS rate, change FROM refreshed_minute_board
