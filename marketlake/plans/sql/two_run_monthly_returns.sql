-- uses: screen_quotes, screen_quarantine
-- Warehouse monthly_returns after the flagship of 2025-06-01 is upserted with the flagship of
-- 2025-07-01 on (symbol, bar_date): new keys inserted, changed rows updated (first load date kept,
-- change stamp moved), equal rows and keys only in the first run kept.
WITH uni_a AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2025-06-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
pb_a AS (SELECT * FROM price_bars WHERE symbol IN (SELECT symbol FROM uni_a)),
d_a AS (SELECT DISTINCT * FROM pb_a
            WHERE CAST(bar_time AS DATE) >= DATE '2015-06-04' AND CAST(bar_time AS DATE) < DATE '2025-06-01'),
r_a AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_time, bar_interval
                               ORDER BY landed_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                        dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM d_a
),
cur_a AS (SELECT *, CAST(bar_time AS DATE) AS bar_date FROM r_a WHERE rn = 1),
choice_a AS (SELECT symbol, max(CASE WHEN bar_interval = '1d' THEN 1 ELSE 0 END) AS has_daily
                 FROM pb_a GROUP BY symbol),
b_a AS (SELECT cur_a.* FROM cur_a JOIN choice_a USING (symbol)
            WHERE cur_a.bar_interval = '1d' OR choice_a.has_daily = 0),
m_a AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_a GROUP BY 1, 2
),
l_a AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_a),
run_a AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2025-05-31' AS load_date, TIMESTAMPTZ '2025-06-01 02:30:00+00' AS ingested_at
  FROM l_a
),
uni_b AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2025-07-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
pb_b AS (SELECT * FROM price_bars WHERE symbol IN (SELECT symbol FROM uni_b)),
d_b AS (SELECT DISTINCT * FROM pb_b
            WHERE CAST(bar_time AS DATE) >= DATE '2015-07-04' AND CAST(bar_time AS DATE) < DATE '2025-07-01'),
r_b AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_time, bar_interval
                               ORDER BY landed_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                        dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM d_b
),
cur_b AS (SELECT *, CAST(bar_time AS DATE) AS bar_date FROM r_b WHERE rn = 1),
choice_b AS (SELECT symbol, max(CASE WHEN bar_interval = '1d' THEN 1 ELSE 0 END) AS has_daily
                 FROM pb_b GROUP BY symbol),
b_b AS (SELECT cur_b.* FROM cur_b JOIN choice_b USING (symbol)
            WHERE cur_b.bar_interval = '1d' OR choice_b.has_daily = 0),
m_b AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_b GROUP BY 1, 2
),
l_b AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_b),
run_b AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2025-06-30' AS load_date, TIMESTAMPTZ '2025-07-01 02:30:00+00' AS ingested_at
  FROM l_b
),
j AS (
  SELECT a.*, b.symbol AS b_symbol, b.bar_date AS b_bar_date, b.open AS b_open, b.high AS b_high, b.low AS b_low,
         b.close AS b_close, b.volume AS b_volume, b.dividends AS b_dividends, b.splits AS b_splits,
         b.prev_close AS b_prev_close, b.return_abs AS b_return_abs, b.return_pct AS b_return_pct,
         b.load_date AS b_load_date, b.ingested_at AS b_ingested_at,
         a.symbol IS NOT NULL AND b.symbol IS NOT NULL AND a.open IS NOT DISTINCT FROM b.open AND a.high IS NOT DISTINCT FROM b.high AND a.low IS NOT DISTINCT FROM b.low AND a.close IS NOT DISTINCT FROM b.close AND a.volume IS NOT DISTINCT FROM b.volume AND a.dividends IS NOT DISTINCT FROM b.dividends AND a.splits IS NOT DISTINCT FROM b.splits AND a.prev_close IS NOT DISTINCT FROM b.prev_close AND a.return_abs IS NOT DISTINCT FROM b.return_abs AND a.return_pct IS NOT DISTINCT FROM b.return_pct AS same
  FROM run_a a FULL OUTER JOIN run_b b ON a.symbol = b.symbol AND a.bar_date = b.bar_date
)
SELECT coalesce(b_symbol, symbol) AS symbol, coalesce(b_bar_date, bar_date) AS bar_date,
       CASE WHEN symbol IS NULL OR (b_symbol IS NOT NULL AND NOT same) THEN b_open ELSE open END AS open,
       CASE WHEN symbol IS NULL OR (b_symbol IS NOT NULL AND NOT same) THEN b_high ELSE high END AS high,
       CASE WHEN symbol IS NULL OR (b_symbol IS NOT NULL AND NOT same) THEN b_low ELSE low END AS low,
       CASE WHEN symbol IS NULL OR (b_symbol IS NOT NULL AND NOT same) THEN b_close ELSE close END AS close,
       CASE WHEN symbol IS NULL OR (b_symbol IS NOT NULL AND NOT same) THEN b_volume ELSE volume END AS volume,
       CASE WHEN symbol IS NULL OR (b_symbol IS NOT NULL AND NOT same) THEN b_dividends ELSE dividends END AS dividends,
       CASE WHEN symbol IS NULL OR (b_symbol IS NOT NULL AND NOT same) THEN b_splits ELSE splits END AS splits,
       CASE WHEN symbol IS NULL OR (b_symbol IS NOT NULL AND NOT same) THEN b_prev_close ELSE prev_close END AS prev_close,
       CASE WHEN symbol IS NULL OR (b_symbol IS NOT NULL AND NOT same) THEN b_return_abs ELSE return_abs END AS return_abs,
       CASE WHEN symbol IS NULL OR (b_symbol IS NOT NULL AND NOT same) THEN b_return_pct ELSE return_pct END AS return_pct,
       CASE WHEN symbol IS NULL THEN b_load_date ELSE load_date END AS load_date,
       CASE WHEN symbol IS NULL OR (b_symbol IS NOT NULL AND NOT same) THEN b_ingested_at ELSE ingested_at END
         AS ingested_at
FROM j
