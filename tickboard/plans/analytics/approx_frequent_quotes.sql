SELECT currency_pair, rate, count(*) AS estimated_ticks,
    (SELECT count(*) FROM usable) AS total_ticks
FROM usable
GROUP BY currency_pair, rate
HAVING 1000 * count(*) >= (SELECT count(*) FROM usable)
