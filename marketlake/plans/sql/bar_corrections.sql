-- Bars landed in more than one distinct version, with first and current close.
WITH d AS (SELECT DISTINCT * FROM price_bars),
r AS (
  SELECT *,
         count(*) OVER k AS versions,
         min(landed_at) OVER k AS first_landed_at,
         max(landed_at) OVER k AS last_landed_at,
         first(close) OVER (PARTITION BY symbol, bar_time, bar_interval
                            ORDER BY landed_at, close NULLS FIRST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_close,
         row_number() OVER (PARTITION BY symbol, bar_time, bar_interval
                            ORDER BY landed_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                     open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                     dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM d WINDOW k AS (PARTITION BY symbol, bar_time, bar_interval)
)
SELECT symbol, bar_time, bar_interval, first_close, close AS current_close, first_landed_at,
       last_landed_at, versions, close - first_close AS close_change
FROM r WHERE rn = 1 AND versions > 1
