-- uses: index_history
-- Daily returns of catalogued indices over all dates, without audit columns.
WITH k AS (
  SELECT h.*, c.index_name FROM index_history h JOIN index_catalogue c USING (index_code)
  WHERE h.status = 'ok'
),
l AS (SELECT *, lag(close) OVER (PARTITION BY index_code ORDER BY bar_date) AS prev_close FROM k)
SELECT index_code, index_name, bar_date, open, high, low, close, adj_close, volume, prev_close,
       close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct
FROM l
