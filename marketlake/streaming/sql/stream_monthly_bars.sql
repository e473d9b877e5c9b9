-- uses: all_monthly_returns
-- The stream's final table equals the monthly bars and returns over all history.
SELECT * FROM all_monthly_returns
