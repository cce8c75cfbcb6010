SELECT * FROM live_view
