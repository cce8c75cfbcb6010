WITH delivered AS (
    SELECT event_id, event_time, currency_pair, rate
    FROM good_lines
    QUALIFY copy_no = max(copy_no) OVER (PARTITION BY event_id)
)
SELECT delivered.*,
    CASE WHEN ticks.event_id IS NULL THEN 'inserted'
        WHEN ticks.event_time IS NOT DISTINCT FROM delivered.event_time
            AND ticks.currency_pair IS NOT DISTINCT FROM delivered.currency_pair
            AND ticks.rate IS NOT DISTINCT FROM delivered.rate THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM delivered LEFT JOIN ticks ON delivered.event_id = ticks.event_id
UNION ALL
SELECT *, 'kept' FROM ticks ANTI JOIN delivered USING (event_id)
