SELECT * FROM ticks WHERE rate <> 0
