-- uses: universe_changes
-- The maintained report must equal the one computed from all landed responses at once.
SELECT * FROM universe_changes
