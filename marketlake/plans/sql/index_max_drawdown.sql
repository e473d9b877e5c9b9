-- uses: index_history
-- Largest peak-to-trough fall of each catalogued index's monthly close over its whole history.
WITH k AS (
  SELECT h.* FROM index_history h JOIN index_catalogue c USING (index_code) WHERE h.status = 'ok'
),
p AS (
  SELECT index_code, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date, first(close ORDER BY bar_time DESC) AS close
  FROM k GROUP BY 1, 2
),
q AS (SELECT * FROM p WHERE isfinite(close) AND close > 0),
t AS (
  SELECT *, close / max(close) OVER (PARTITION BY index_code ORDER BY bar_date ROWS UNBOUNDED PRECEDING) - 1 AS dd,
         max(close) OVER (PARTITION BY index_code ORDER BY bar_date ROWS UNBOUNDED PRECEDING) AS peak
  FROM q
),
w AS (SELECT index_code, min(dd) AS mdd, count(*) AS months FROM t GROUP BY 1),
tr AS (SELECT t.index_code, min(t.bar_date) AS trough_date FROM t JOIN w ON t.index_code = w.index_code AND t.dd = w.mdd GROUP BY 1),
pv AS (SELECT tr.index_code, tr.trough_date, t.peak FROM tr JOIN t ON t.index_code = tr.index_code AND t.bar_date = tr.trough_date),
pd AS (
  SELECT pv.index_code, min(q.bar_date) AS peak_date
  FROM pv JOIN q ON q.index_code = pv.index_code AND q.close = pv.peak AND q.bar_date <= pv.trough_date GROUP BY 1
)
SELECT w.index_code, w.mdd AS max_drawdown, pd.peak_date, tr.trough_date, w.months
FROM w JOIN tr USING (index_code) JOIN pd USING (index_code)
