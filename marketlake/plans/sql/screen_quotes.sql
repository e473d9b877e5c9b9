-- Every quote of every top-level entry's quotes list of each JSON-object response, in list order.
WITH v AS (
  SELECT screen_id, screen, fetched_at, payload FROM quote_screens
  WHERE json_valid(payload) AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
),
e AS (
  SELECT screen_id, screen, fetched_at, k AS list_name,
         json_extract(payload, '$."' || k || '".quotes') AS quotes
  FROM v, unnest(json_keys(payload)) AS t(k)
),
q AS (
  SELECT screen_id, screen, list_name, fetched_at, i - 1 AS position,
         json_extract(quotes, '$[' || CAST(i - 1 AS VARCHAR) || ']') AS q
  FROM e, range(1, CAST(json_array_length(quotes) AS BIGINT) + 1) AS r(i)
  WHERE json_type(quotes) = 'ARRAY'
)
SELECT screen_id, screen, list_name, fetched_at, CAST(position AS INTEGER) AS position,
       q ->> 'symbol' AS symbol, q ->> 'shortName' AS short_name, q ->> 'displayName' AS display_name,
       CASE WHEN json_type(q, '$.regularMarketPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(q ->> 'regularMarketPrice' AS DOUBLE) END AS price,
       CASE WHEN json_type(q, '$.regularMarketChange') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(q ->> 'regularMarketChange' AS DOUBLE) END AS price_change,
       CASE WHEN json_type(q, '$.regularMarketChangePercent') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(q ->> 'regularMarketChangePercent' AS DOUBLE) END AS price_change_pct,
       CASE WHEN json_type(q, '$.regularMarketVolume') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(q ->> 'regularMarketVolume' AS BIGINT) END AS volume,
       CASE WHEN json_type(q, '$.marketCap') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(q ->> 'marketCap' AS BIGINT) END AS market_cap,
       q ->> 'fullExchangeName' AS exchange_name, q ->> 'quoteSourceName' AS quote_source
FROM q
