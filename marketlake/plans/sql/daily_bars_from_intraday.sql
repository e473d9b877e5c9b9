-- Intraday bars rolled up into one daily bar per symbol, interval and local date.
WITH d AS (SELECT DISTINCT * FROM price_bars WHERE bar_interval <> '1d'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_time, bar_interval
                               ORDER BY landed_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                        dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM d
)
SELECT symbol, bar_interval, CAST(bar_time AS DATE) AS bar_date,
       first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
       first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       sum(dividends) AS dividends,
       coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits,
       count(*) AS bars, min(bar_time) AS first_bar_time, max(bar_time) AS last_bar_time
FROM r WHERE rn = 1 GROUP BY 1, 2, 3
