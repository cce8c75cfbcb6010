SELECT ccy_couple, rate::DOUBLE AS rate, change FROM report
