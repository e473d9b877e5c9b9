-- uses: most_active_history, screen_quarantine
-- Symbols entering and leaving between consecutive distinct usable most-actives responses.
WITH r AS (
  SELECT screen_id, fetched_at, payload FROM quote_screens
  WHERE screen = 'most_actives' AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
),
k AS (SELECT min(screen_id) AS screen_id, fetched_at FROM r GROUP BY fetched_at, payload),
o AS (SELECT screen_id, fetched_at, lag(screen_id) OVER (ORDER BY fetched_at, screen_id) AS prev_id FROM k),
m AS (SELECT DISTINCT screen_id, symbol FROM most_active_history)
SELECT o.screen_id, o.fetched_at, m.symbol, 'entered' AS change
FROM o JOIN m ON m.screen_id = o.screen_id
WHERE o.prev_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM m p WHERE p.screen_id = o.prev_id AND p.symbol = m.symbol)
UNION ALL
SELECT o.screen_id, o.fetched_at, m.symbol, 'left' AS change
FROM o JOIN m ON m.screen_id = o.prev_id
WHERE NOT EXISTS (SELECT 1 FROM m c WHERE c.screen_id = o.screen_id AND c.symbol = m.symbol)
