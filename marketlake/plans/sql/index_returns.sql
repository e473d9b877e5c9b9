-- uses: index_history
-- Daily returns of catalogued indices over the lookback 2015-07-04 .. 2025-07-01 (excluded).
WITH k AS (
  SELECT h.*, c.index_name FROM index_history h JOIN index_catalogue c USING (index_code)
  WHERE h.status = 'ok' AND h.bar_date >= DATE '2015-07-04' AND h.bar_date < DATE '2025-07-01'
),
l AS (SELECT *, lag(close) OVER (PARTITION BY index_code ORDER BY bar_date) AS prev_close FROM k)
SELECT index_code, open, high, low, close, adj_close, volume, index_name, bar_date, prev_close,
       close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
       '2025-06-30' AS load_date, TIMESTAMPTZ '2025-07-01 02:30:00+00' AS ingested_at
FROM l ORDER BY index_code, bar_date
