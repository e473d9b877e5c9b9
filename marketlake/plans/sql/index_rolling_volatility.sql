-- uses: index_history
-- Trailing 12-row mean and sample standard deviation of each catalogued index's monthly returns.
WITH k AS (
  SELECT h.* FROM index_history h JOIN index_catalogue c USING (index_code) WHERE h.status = 'ok'
),
m AS (
  SELECT index_code, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date, first(close ORDER BY bar_time DESC) AS close
  FROM k GROUP BY 1, 2
),
r AS (
  SELECT index_code, bar_date,
         (close - lag(close) OVER (PARTITION BY index_code ORDER BY bar_date))
           / nullif(lag(close) OVER (PARTITION BY index_code ORDER BY bar_date), 0) * 100 AS return_pct
  FROM m
)
SELECT index_code, bar_date, return_pct,
       CASE WHEN count(*) OVER w = 12 AND count(return_pct) OVER w = 12 THEN avg(return_pct) OVER w END AS mean_12m,
       CASE WHEN count(*) OVER w = 12 AND count(return_pct) OVER w = 12 THEN stddev_samp(return_pct) OVER w END
         AS volatility_12m
FROM r
WINDOW w AS (PARTITION BY index_code ORDER BY bar_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
