-- Split bars among current bars, with each symbol's running split factor and number.
WITH d AS (SELECT DISTINCT * FROM price_bars),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_time, bar_interval
                               ORDER BY landed_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                        dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM d
),
s AS (SELECT * FROM r WHERE rn = 1 AND stock_splits IS NOT NULL AND NOT isnan(stock_splits) AND stock_splits <> 0)
SELECT symbol, bar_interval, CAST(bar_time AS DATE) AS bar_date, stock_splits AS ratio,
       product(stock_splits) OVER (PARTITION BY symbol ORDER BY bar_time, bar_interval
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_factor,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY bar_time, bar_interval) AS INTEGER) AS split_number
FROM s
