-- uses: all_monthly_returns
-- Each month recomputed from the bars landed before its own cut-off, 03:00 on the second of the next month,
-- and compared with the month as it stands now.
WITH months AS (
  SELECT DISTINCT bar_date AS m, bar_date + INTERVAL 1 MONTH + INTERVAL 27 HOUR AS cut FROM all_monthly_returns
),
seen AS (
  SELECT months.m, b.symbol, b.bar_interval, b.bar_time, CAST(date_trunc('month', b.bar_time) AS DATE) AS bar_month, b.close,
         row_number() OVER (PARTITION BY months.m, b.symbol, b.bar_interval, date_trunc('month', b.bar_time)
                            ORDER BY b.bar_time DESC, b.landed_at DESC, b.close DESC NULLS LAST) AS rn,
         max(CASE WHEN b.bar_interval = '1d' THEN 1 ELSE 0 END) OVER (PARTITION BY months.m, b.symbol) AS has_daily
  FROM price_bars b JOIN months ON b.landed_at < months.cut AT TIME ZONE 'UTC'
),
closes AS (
  SELECT m, symbol, bar_month, close, lag(close) OVER (PARTITION BY m, symbol ORDER BY bar_month) AS prev_close
  FROM seen WHERE rn = 1 AND (bar_interval = '1d' OR has_daily = 0)
),
firsts AS (
  SELECT symbol, m AS bar_date, close AS first_close,
         (close - prev_close) / nullif(prev_close, 0) * 100 AS first_return_pct
  FROM closes WHERE bar_month = m
)
SELECT c.symbol, c.bar_date, f.symbol IS NOT NULL AS reported, f.first_close, c.close, f.first_return_pct, c.return_pct
FROM all_monthly_returns c LEFT JOIN firsts f ON f.symbol = c.symbol AND f.bar_date = c.bar_date
WHERE f.symbol IS NULL OR c.close IS DISTINCT FROM f.first_close OR c.return_pct IS DISTINCT FROM f.first_return_pct
