SELECT currency_pair, coalesce($change_pct || '%', 'N/A') AS change
FROM current_rates LEFT JOIN baselines USING (currency_pair)
