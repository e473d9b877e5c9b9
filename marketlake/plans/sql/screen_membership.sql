-- uses: most_active_history
-- How often and when each symbol was among the most active stocks.
SELECT symbol, count(DISTINCT screen_id) AS responses,
       count(DISTINCT CAST(timezone('UTC', fetched_at) AS DATE)) AS fetch_days,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, CAST(min(rank) AS INTEGER) AS best_rank,
       count(DISTINCT CASE WHEN rank <= 10 THEN screen_id END) AS top10
FROM most_active_history GROUP BY symbol
