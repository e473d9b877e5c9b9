-- uses: all_monthly_returns
-- Trailing twelve calendar months of cash dividends and their yield on the month's close.
WITH m AS (SELECT *, year(bar_date) * 12 + month(bar_date) AS month_no FROM all_monthly_returns),
t AS (
  SELECT symbol, bar_date, close,
         sum(dividends) OVER (PARTITION BY symbol ORDER BY month_no RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
           AS dividends_12m
  FROM m
)
SELECT symbol, bar_date, close, dividends_12m, dividends_12m / nullif(close, 0) * 100 AS dividend_yield_pct
FROM t
