-- Day-over-day returns on every symbol's current daily bars.
WITH d AS (SELECT DISTINCT * FROM price_bars WHERE bar_interval = '1d'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_time, bar_interval
                               ORDER BY landed_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                        dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM d
),
l AS (SELECT symbol, bar_time, CAST(bar_time AS DATE) AS bar_date, close,
             lag(close) OVER (PARTITION BY symbol ORDER BY bar_time) AS prev_close
      FROM r WHERE rn = 1)
SELECT symbol, bar_date, close, prev_close, close - prev_close AS return_abs,
       (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct
FROM l
