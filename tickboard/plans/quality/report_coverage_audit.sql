WITH states AS (
    SELECT currency_pair AS ccy_couple,
        min(state) FILTER (event_time >= (SELECT anchor_time FROM anchor) - 30000) AS now,
        min(state) FILTER (event_time BETWEEN 1708466370000 AND 1708466400000) AS at_close,
        max(event_time) FILTER (rate <> 0) AS last_priced_time
    FROM (SELECT *, CASE WHEN rate <> 0 THEN 'priced' ELSE 'unpriced' END AS state FROM ticks)
    WHERE currency_pair IS NOT NULL
    GROUP BY currency_pair
)
SELECT ccy_couple, coalesce(now, 'silent') AS current_state,
    coalesce(at_close, 'silent') AS baseline_state,
    ccy_couple IN (SELECT ccy_couple FROM report) AS in_report,
    change IS NOT NULL AS on_board, last_priced_time
FROM states FULL JOIN minute_board USING (ccy_couple)
