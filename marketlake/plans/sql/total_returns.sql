-- uses: all_monthly_returns
-- Month-over-month returns including the month's cash dividends.
SELECT symbol, bar_date, close, dividends, prev_close, return_pct,
       (close + coalesce(dividends, 0.0) - prev_close) / nullif(prev_close, 0) * 100 AS total_return_pct
FROM all_monthly_returns
