-- Hourly (UTC) landing counts of stock bars per interval, with distinct symbols and late rows.
WITH r AS (
  SELECT date_trunc('hour', timezone('UTC', landed_at)) AS hour_utc, bar_interval, symbol,
         CAST(bar_time AS DATE) AS bar_date
  FROM price_bars
)
SELECT timezone('UTC', hour_utc) AS window_start, bar_interval, count(*) AS rows,
       count(DISTINCT symbol) AS symbols,
       count(*) FILTER (WHERE CAST(hour_utc AS DATE) - bar_date > 2) AS late_rows
FROM r GROUP BY hour_utc, bar_interval
