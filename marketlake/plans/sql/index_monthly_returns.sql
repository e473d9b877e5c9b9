-- uses: index_history
-- Monthly bars and returns of catalogued indices over the lookback.
WITH k AS (
  SELECT h.*, c.index_name FROM index_history h JOIN index_catalogue c USING (index_code)
  WHERE h.status = 'ok' AND h.bar_date >= DATE '2015-07-04' AND h.bar_date < DATE '2025-07-01'
),
m AS (
  SELECT index_code, index_name, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, first(adj_close ORDER BY bar_time DESC) AS adj_close,
         CAST(sum(volume) AS BIGINT) AS volume
  FROM k GROUP BY 1, 2, 3
),
l AS (SELECT *, lag(close) OVER (PARTITION BY index_code ORDER BY bar_date) AS prev_close FROM m)
SELECT index_code, index_name, bar_date, open, high, low, close, adj_close, volume, prev_close,
       close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct
FROM l
