-- uses: latest_bars
-- The stream's final table equals the current version of every landed bar.
SELECT * FROM latest_bars
