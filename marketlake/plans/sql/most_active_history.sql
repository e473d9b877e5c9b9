-- uses: screen_quotes, screen_quarantine
-- Top 200 quotes (non-NULL symbol) of every usable most-actives response, ranked without ties.
WITH v AS (
  SELECT screen_id FROM quote_screens
  WHERE screen = 'most_actives' AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
),
r AS (
  SELECT s.screen_id, s.fetched_at,
         CAST(row_number() OVER (PARTITION BY s.screen_id
                                 ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position) AS INTEGER) AS rank,
         s.symbol, s.volume, s.market_cap
  FROM screen_quotes s JOIN v USING (screen_id) WHERE s.symbol IS NOT NULL
)
SELECT * FROM r WHERE rank <= 200
