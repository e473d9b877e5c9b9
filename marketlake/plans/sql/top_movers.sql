-- uses: all_monthly_returns
-- Five best and five worst usable monthly returns per month, ties by symbol.
WITH u AS (SELECT bar_date, symbol, return_pct FROM all_monthly_returns
           WHERE return_pct IS NOT NULL AND NOT isnan(return_pct)),
g AS (SELECT bar_date, 'gainer' AS direction,
             CAST(row_number() OVER (PARTITION BY bar_date ORDER BY return_pct DESC, symbol) AS INTEGER) AS rank,
             symbol, return_pct FROM u),
l AS (SELECT bar_date, 'loser' AS direction,
             CAST(row_number() OVER (PARTITION BY bar_date ORDER BY return_pct ASC, symbol) AS INTEGER) AS rank,
             symbol, return_pct FROM u)
SELECT * FROM g WHERE rank <= 5
UNION ALL
SELECT * FROM l WHERE rank <= 5
