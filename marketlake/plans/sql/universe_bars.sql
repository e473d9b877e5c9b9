-- uses: latest_bars, active_quotes
-- Current stock bars of the universe's symbols, all dates.
SELECT * FROM latest_bars WHERE symbol IN (SELECT symbol FROM active_quotes WHERE symbol IS NOT NULL)
