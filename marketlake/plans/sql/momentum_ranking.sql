-- uses: all_monthly_returns
-- Twelve-to-one-month momentum of every symbol, percentile-ranked within each month (highest first).
WITH l AS (
  SELECT symbol, bar_date,
         lag(close, 1) OVER (PARTITION BY symbol ORDER BY bar_date) AS recent,
         lag(close, 12) OVER (PARTITION BY symbol ORDER BY bar_date) AS early
  FROM all_monthly_returns
),
m AS (
  SELECT symbol, bar_date,
         CASE WHEN isfinite(recent) AND isfinite(early) AND recent > 0 AND early > 0
              THEN recent / early * 100 - 100 END AS momentum_pct
  FROM l
)
SELECT symbol, bar_date, momentum_pct,
       percent_rank() OVER (PARTITION BY bar_date ORDER BY momentum_pct DESC) AS momentum_rank
FROM m WHERE momentum_pct IS NOT NULL
