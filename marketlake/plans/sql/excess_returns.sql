-- uses: all_monthly_returns, index_history
-- Monthly stock returns beside the ^NBXC index's monthly returns (whole history), and the excess.
WITH k AS (
  SELECT h.* FROM index_history h JOIN index_catalogue c USING (index_code)
  WHERE h.status = 'ok' AND h.index_code = '^NBXC'
),
m AS (
  SELECT CAST(date_trunc('month', bar_date) AS DATE) AS bar_date, first(close ORDER BY bar_time DESC) AS close
  FROM k GROUP BY 1
),
b AS (
  SELECT bar_date, (close - lag(close) OVER (ORDER BY bar_date)) / nullif(lag(close) OVER (ORDER BY bar_date), 0) * 100
         AS index_return_pct
  FROM m
)
SELECT s.symbol, s.bar_date, s.return_pct, b.index_return_pct, s.return_pct - b.index_return_pct AS excess_pct
FROM all_monthly_returns s JOIN b USING (bar_date)
