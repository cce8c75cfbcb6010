SELECT * FROM refreshed_minute_board
