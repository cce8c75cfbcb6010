WITH surrounded AS (
    SELECT *, list_sort(list(rate) OVER (
        PARTITION BY currency_pair ORDER BY event_time, event_id
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)) AS neighbours
    FROM usable
)
SELECT * EXCLUDE (neighbours), neighbours[(len(neighbours) + 1) // 2] AS neighbour_rate
FROM surrounded
WHERE len(neighbours) >= 4
    AND 100 * abs(rate::DECIMAL(38, 10) - neighbour_rate) > abs(neighbour_rate)
