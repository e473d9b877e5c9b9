-- Per UTC landing day: landed rows, rows more than two days late, longest delay, corrections.
WITH r AS (
  SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date,
         CAST(bar_time AS DATE) AS bar_date,
         landed_at > min(landed_at) OVER (PARTITION BY symbol, bar_time, bar_interval) AS correction
  FROM price_bars
)
SELECT landing_date, count(*) AS rows,
       count(*) FILTER (WHERE landing_date - bar_date > 2) AS late_rows,
       CAST(max(landing_date - bar_date) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE correction) AS corrections
FROM r GROUP BY landing_date
