-- uses: all_monthly_returns
-- Largest peak-to-trough fall of each symbol's positive finite monthly close.
WITH p AS (SELECT symbol, bar_date, close FROM all_monthly_returns WHERE isfinite(close) AND close > 0),
t AS (
  SELECT *, close / max(close) OVER (PARTITION BY symbol ORDER BY bar_date ROWS UNBOUNDED PRECEDING) - 1 AS dd,
         max(close) OVER (PARTITION BY symbol ORDER BY bar_date ROWS UNBOUNDED PRECEDING) AS peak
  FROM p
),
w AS (SELECT symbol, min(dd) AS mdd, count(*) AS months FROM t GROUP BY 1),
tr AS (SELECT t.symbol, min(t.bar_date) AS trough_date FROM t JOIN w ON t.symbol = w.symbol AND t.dd = w.mdd GROUP BY 1),
pv AS (SELECT tr.symbol, tr.trough_date, t.peak FROM tr JOIN t ON t.symbol = tr.symbol AND t.bar_date = tr.trough_date),
pd AS (
  SELECT pv.symbol, min(p.bar_date) AS peak_date
  FROM pv JOIN p ON p.symbol = pv.symbol AND p.close = pv.peak AND p.bar_date <= pv.trough_date GROUP BY 1
)
SELECT w.symbol, w.mdd AS max_drawdown, pd.peak_date, tr.trough_date, w.months
FROM w JOIN tr USING (symbol) JOIN pd USING (symbol)
