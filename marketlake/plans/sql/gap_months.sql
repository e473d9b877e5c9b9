-- uses: all_monthly_returns
-- Calendar months missing strictly inside each symbol's monthly series.
WITH n AS (SELECT symbol, bar_date, lead(bar_date) OVER (PARTITION BY symbol ORDER BY bar_date) AS nxt
           FROM all_monthly_returns)
SELECT symbol, CAST(g.m AS DATE) AS missing_month, bar_date AS gap_start, nxt AS gap_end
FROM n, LATERAL (SELECT unnest(generate_series(CAST(n.bar_date + INTERVAL 1 MONTH AS TIMESTAMP),
                                               CAST(n.nxt - INTERVAL 1 MONTH AS TIMESTAMP),
                                               INTERVAL 1 MONTH)) AS m) g
WHERE nxt > bar_date + INTERVAL 1 MONTH
