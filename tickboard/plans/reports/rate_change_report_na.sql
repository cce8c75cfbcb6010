SELECT currency_pair AS ccy_couple, round(current_rate, 5)::DECIMAL(16, 5) AS rate,
    coalesce($change_pct || '%', 'N/A') AS change, current_rate, yesterday_rate
FROM current_rates LEFT JOIN baselines USING (currency_pair)
