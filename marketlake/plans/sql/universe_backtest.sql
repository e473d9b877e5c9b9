-- uses: most_active_history, all_monthly_returns
-- Equal parts of the universe known before each month, held for that month.
WITH r AS (
  SELECT DISTINCT h.screen_id, h.fetched_at, greatest(q.fetched_at, q.landed_at) AS known_at
  FROM most_active_history h JOIN quote_screens q ON q.screen_id = h.screen_id
),
c AS (
  SELECT m.month, r.screen_id, r.fetched_at, row_number() OVER (PARTITION BY m.month ORDER BY r.fetched_at DESC, r.screen_id) AS n
  FROM (SELECT DISTINCT bar_date AS month FROM all_monthly_returns) m JOIN r ON r.known_at < CAST(m.month AS TIMESTAMPTZ)
),
s AS (
  SELECT DISTINCT c.month, c.fetched_at, h.symbol
  FROM c JOIN most_active_history h ON h.screen_id = c.screen_id WHERE c.n = 1
),
u AS (
  SELECT m.symbol, m.bar_date, m.return_pct
  FROM all_monthly_returns m JOIN all_monthly_returns b ON b.symbol = m.symbol AND b.bar_date = m.bar_date - INTERVAL 1 MONTH
  WHERE isfinite(m.return_pct)
),
a AS (
  SELECT s.month, s.fetched_at, count(*) AS holdings, count(u.return_pct) AS priced, avg(u.return_pct) AS return_pct
  FROM s LEFT JOIN u ON u.symbol = s.symbol AND u.bar_date = s.month GROUP BY s.month, s.fetched_at
)
SELECT month, fetched_at AS screen_fetched_at, holdings, priced, return_pct,
       product(coalesce(1 + return_pct / 100, 1)) OVER (ORDER BY month) AS growth
FROM a
