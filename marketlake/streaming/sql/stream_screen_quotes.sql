-- uses: screen_quotes
-- The stream's final table equals every response flattened.
SELECT * FROM screen_quotes
