SELECT * REPLACE (rate::VARCHAR::DOUBLE AS rate) FROM ticks
