-- Open days of a symbol's exchange between its first and last daily bar that have no bar.
WITH b AS (SELECT DISTINCT symbol, CAST(bar_time AS DATE) AS day FROM price_bars WHERE bar_interval = '1d'),
s AS (
  SELECT symbol, CASE WHEN contains(symbol, '.') THEN '.' || split_part(symbol, '.', -1) ELSE '' END AS exchange_suffix,
         min(day) AS first_day, max(day) AS last_day
  FROM b GROUP BY symbol
),
o AS (SELECT DISTINCT exchange_suffix, calendar_date AS missing_date FROM exchange_calendar WHERE is_open),
g AS (
  SELECT symbol, exchange_suffix, missing_date FROM s JOIN o USING (exchange_suffix)
  WHERE missing_date BETWEEN first_day AND last_day AND (symbol, missing_date) NOT IN (SELECT symbol, day FROM b)
)
SELECT g.symbol, g.exchange_suffix, g.missing_date, p.day AS previous_bar_date, n.day AS next_bar_date
FROM g ASOF JOIN b p ON p.symbol = g.symbol AND g.missing_date >= p.day
ASOF JOIN b n ON n.symbol = g.symbol AND g.missing_date <= n.day
