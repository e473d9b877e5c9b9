-- uses: most_active_history
-- Share of the universe replaced between the last responses of neighbouring months.
WITH h AS (SELECT *, CAST(date_trunc('month', fetched_at) AS DATE) AS month FROM most_active_history),
r AS (
  SELECT DISTINCT month, first_value(screen_id) OVER (PARTITION BY month ORDER BY fetched_at DESC, screen_id) AS screen_id
  FROM h
),
p AS (
  SELECT month, screen_id, lag(month) OVER (ORDER BY month) AS previous_month, lag(screen_id) OVER (ORDER BY month) AS previous_id
  FROM r
),
m AS (SELECT DISTINCT screen_id, symbol FROM h),
n AS (SELECT screen_id, count(*) AS symbols FROM m GROUP BY screen_id),
b AS (
  SELECT p.month, count(*) AS kept
  FROM p JOIN m x ON x.screen_id = p.screen_id JOIN m y ON y.screen_id = p.previous_id AND y.symbol = x.symbol
  GROUP BY p.month
)
SELECT p.month, p.previous_month, n.symbols, o.symbols AS previous_symbols, n.symbols - coalesce(kept, 0) AS entered,
       o.symbols - coalesce(kept, 0) AS departed, (o.symbols - coalesce(kept, 0)) / o.symbols AS turnover
FROM p JOIN n ON n.screen_id = p.screen_id JOIN n o ON o.screen_id = p.previous_id LEFT JOIN b ON b.month = p.month
