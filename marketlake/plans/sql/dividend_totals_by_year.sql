-- Cash dividends (> 0) per symbol and calendar year of each symbol's chosen series.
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
b AS (SELECT cur.* FROM cur JOIN choice USING (symbol) WHERE cur.bar_interval = '1d' OR choice.has_daily = 0)
SELECT symbol, CAST(year(bar_date) AS INTEGER) AS year, count(*) AS payments,
       sum(dividends) AS dividends_total, max(bar_date) AS last_payment_date
FROM b WHERE dividends > 0 AND NOT isnan(dividends) GROUP BY 1, 2
