-- uses: latest_bars, align_daily_with_index
-- Daily returns beyond the ^NBXC index around each dividend, by joining every event with the symbol's bars.
WITH a AS (
  SELECT b.symbol, b.dividends, r.return_pct - r.index_return_pct AS abnormal,
         row_number() OVER (PARTITION BY b.symbol ORDER BY b.bar_time) AS n
  FROM latest_bars b JOIN align_daily_with_index r ON r.symbol = b.symbol AND r.bar_date = b.bar_date
  WHERE b.bar_interval = '1d'
),
e AS (SELECT symbol, n FROM a WHERE dividends > 0 AND NOT isnan(dividends)),
x AS (
  SELECT CAST(a.n - e.n AS INTEGER) AS day_offset, a.abnormal
  FROM e JOIN a ON a.symbol = e.symbol AND a.n BETWEEN e.n - 10 AND e.n + 10
  WHERE isfinite(a.abnormal)
),
g AS (SELECT day_offset, count(*) AS events, avg(abnormal) AS mean, stddev_samp(abnormal) AS std FROM x GROUP BY 1),
o AS (SELECT CAST(range AS INTEGER) AS day_offset FROM range(-10, 11))
SELECT day_offset, coalesce(events, 0) AS events, mean AS mean_abnormal_pct, std AS std_abnormal_pct,
       sum(coalesce(mean, 0)) OVER (ORDER BY day_offset) AS cumulative_pct
FROM o LEFT JOIN g USING (day_offset)
