-- uses: all_monthly_returns
-- Trailing 12-row mean and sample standard deviation of monthly returns.
SELECT symbol, bar_date, return_pct,
       CASE WHEN count(*) OVER w = 12 AND count(return_pct) OVER w = 12 THEN avg(return_pct) OVER w END AS mean_12m,
       CASE WHEN count(*) OVER w = 12 AND count(return_pct) OVER w = 12 THEN stddev_samp(return_pct) OVER w END
         AS volatility_12m
FROM all_monthly_returns
WINDOW w AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
