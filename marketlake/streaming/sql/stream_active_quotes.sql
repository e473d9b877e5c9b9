-- uses: screen_quotes, screen_quarantine
-- The universe of the newest usable most-actives response of all landed ones, without audit columns.
WITH c AS (
  SELECT screen_id FROM quote_screens
  WHERE screen = 'most_actives' AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
  ORDER BY fetched_at DESC, screen_id LIMIT 1
),
q AS (
  SELECT s.* FROM screen_quotes s JOIN c USING (screen_id) WHERE s.symbol IS NOT NULL
  ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200
)
SELECT symbol, short_name, display_name, price, price_change, price_change_pct, volume, market_cap,
       exchange_name, quote_source
FROM q ORDER BY market_cap DESC NULLS LAST, symbol, position
