WITH RECURSIVE links AS (
    SELECT hour_start, base AS source, counter AS target FROM hourly_quotes
    UNION
    SELECT hour_start, counter, base FROM hourly_quotes
), reached(hour_start, origin, currency) AS (
    SELECT DISTINCT hour_start, source, source FROM links
    UNION
    SELECT links.hour_start, origin, target
    FROM reached JOIN links ON links.hour_start = reached.hour_start AND source = currency
    WHERE target > origin
)
SELECT *, count(*) OVER (PARTITION BY hour_start, component) AS n_currencies
FROM (SELECT hour_start, currency, min(origin) AS component FROM reached GROUP BY ALL)
