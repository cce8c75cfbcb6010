SELECT * FROM current_rates JOIN baselines USING (currency_pair)
