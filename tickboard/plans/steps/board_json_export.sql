SELECT ccy_couple, rate, change FROM live_view
