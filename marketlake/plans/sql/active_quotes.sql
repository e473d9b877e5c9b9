-- uses: screen_quotes, screen_quarantine
-- The 200 most active quotes of the latest usable most-actives response at or before the run,
-- stamped with the run and ordered by market cap.
WITH c AS (
  SELECT screen_id FROM quote_screens
  WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2025-07-01 02:30:00+00'
    AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
  ORDER BY fetched_at DESC, screen_id LIMIT 1
),
q AS (
  SELECT s.* FROM screen_quotes s JOIN c USING (screen_id) WHERE s.symbol IS NOT NULL
  ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200
)
SELECT symbol, short_name, display_name, price, price_change, price_change_pct, volume, market_cap,
       exchange_name, quote_source, '2025-06-30' AS load_date, TIMESTAMPTZ '2025-07-01 02:30:00+00' AS ingested_at
FROM q ORDER BY market_cap DESC NULLS LAST, symbol, position
