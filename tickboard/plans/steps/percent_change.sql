SELECT currency_pair, $change_pct AS change_pct
FROM current_rates LEFT JOIN baselines USING (currency_pair)
