-- Monthly bars and month-over-month returns of every symbol's chosen series
-- (daily bars, or intraday bars for a symbol without daily bars), whole history.
WITH d AS (SELECT DISTINCT * FROM price_bars),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_time, bar_interval
                               ORDER BY landed_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                        dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM d
),
cur AS (SELECT *, CAST(bar_time AS DATE) AS bar_date FROM r WHERE rn = 1),
choice AS (SELECT symbol, max(CASE WHEN bar_interval = '1d' THEN 1 ELSE 0 END) AS has_daily
           FROM price_bars GROUP BY symbol),
b AS (SELECT cur.* FROM cur JOIN choice USING (symbol) WHERE cur.bar_interval = '1d' OR choice.has_daily = 0),
m AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b GROUP BY 1, 2
),
l AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m)
SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
       close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct
FROM l
