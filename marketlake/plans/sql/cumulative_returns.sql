-- uses: all_monthly_returns
-- Growth of one unit: running product of (1 + return_pct / 100) over usable returns.
SELECT symbol, bar_date, return_pct,
       coalesce(product(CASE WHEN return_pct IS NOT NULL AND NOT isnan(return_pct) THEN 1 + return_pct / 100 END)
                OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1.0)
         AS growth
FROM all_monthly_returns
