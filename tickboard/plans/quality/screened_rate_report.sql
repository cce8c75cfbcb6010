WITH windows AS (
    SELECT *, true AS is_current FROM usable
    WHERE event_time >= (SELECT anchor_time FROM anchor) - 30000
    UNION ALL
    SELECT *, false FROM usable WHERE event_time BETWEEN 1708466370000 AND 1708466400000
), medians AS (
    SELECT currency_pair, is_current, list_sort(list(rate))[(count(*) + 1) // 2] AS usual
    FROM windows
    GROUP BY currency_pair, is_current
), rates AS (
    SELECT currency_pair AS ccy_couple, is_current, arg_max(rate, (event_time, event_id)) AS plain,
        arg_max(rate, (event_time, event_id))
            FILTER (100 * abs(rate::DECIMAL(38, 10) - usual) <= abs(usual)) AS sound
    FROM windows JOIN medians USING (currency_pair, is_current)
    GROUP BY currency_pair, is_current
), screened AS (
    SELECT ccy_couple, max(sound) FILTER (is_current) AS current_rate,
        max(sound) FILTER (NOT is_current) AS yesterday_rate, bool_or(plain <> sound) AS is_suspect
    FROM rates
    GROUP BY ccy_couple
)
SELECT report.*, round(current_rate, 5)::DECIMAL(16, 5) AS screened_rate,
    $change_pct || '%' AS screened_change, is_suspect
FROM report JOIN screened USING (ccy_couple)
