-- The move from yesterday_rate to current_rate. DuckDB divides decimals as doubles, hence integers.
CAST(CAST(
    CASE WHEN (current_rate < yesterday_rate) <> (yesterday_rate < 0) THEN -1 ELSE 1 END * (
        CAST((200000 * abs(current_rate::DECIMAL(38, 10) - yesterday_rate) + abs(yesterday_rate))
            * 10000000000 AS HUGEINT)
        // CAST(abs(yesterday_rate::DECIMAL(38, 10)) * 20000000000 AS HUGEINT)
    ) AS DECIMAL(30, 0)) * 0.001 AS DECIMAL(26, 3))
