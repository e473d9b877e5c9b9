-- Current version of every landed stock bar: exact repeats collapsed, newest landing wins,
-- then the largest close (NaN above numbers, NULL below), then the largest volume.
WITH d AS (SELECT DISTINCT * FROM price_bars),
r AS (
  SELECT *,
         count(*) OVER (PARTITION BY symbol, bar_time, bar_interval) AS versions,
         row_number() OVER (PARTITION BY symbol, bar_time, bar_interval
                            ORDER BY landed_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                     open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                     dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM d
)
SELECT symbol, bar_time, bar_interval, open, high, low, close, volume, dividends, stock_splits,
       landed_at, CAST(bar_time AS DATE) AS bar_date, versions
FROM r WHERE rn = 1
