-- uses: screen_quotes, screen_quarantine
-- Thirteen monthly runs of the flagship (as-of 1 July 2024 .. 1 July 2025, each with its own universe)
-- upserted in order on (symbol, bar_date); the final warehouse table.
WITH d AS (SELECT DISTINCT * FROM price_bars),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_time, bar_interval
                               ORDER BY landed_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                                        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                        dividends DESC NULLS LAST, stock_splits DESC NULLS LAST) AS rn
  FROM d
),
cur AS (SELECT *, CAST(bar_time AS DATE) AS bar_date FROM r WHERE rn = 1),
choice AS (SELECT symbol, max(CASE WHEN bar_interval = '1d' THEN 1 ELSE 0 END) AS has_daily
           FROM price_bars GROUP BY symbol),
uni_r00 AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2024-07-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
b_r00 AS (
  SELECT cur.* FROM cur JOIN choice USING (symbol)
  WHERE cur.symbol IN (SELECT symbol FROM uni_r00) AND (cur.bar_interval = '1d' OR choice.has_daily = 0)
    AND cur.bar_date >= DATE '2014-07-04' AND cur.bar_date < DATE '2024-07-01'
),
m_r00 AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_r00 GROUP BY 1, 2
),
l_r00 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_r00),
run_r00 AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2024-06-30' AS load_date, TIMESTAMPTZ '2024-07-01 02:30:00+00' AS ingested_at
  FROM l_r00
),
uni_r01 AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2024-08-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
b_r01 AS (
  SELECT cur.* FROM cur JOIN choice USING (symbol)
  WHERE cur.symbol IN (SELECT symbol FROM uni_r01) AND (cur.bar_interval = '1d' OR choice.has_daily = 0)
    AND cur.bar_date >= DATE '2014-08-04' AND cur.bar_date < DATE '2024-08-01'
),
m_r01 AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_r01 GROUP BY 1, 2
),
l_r01 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_r01),
run_r01 AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2024-07-31' AS load_date, TIMESTAMPTZ '2024-08-01 02:30:00+00' AS ingested_at
  FROM l_r01
),
state_01_j AS (
  SELECT t.symbol AS t_symbol, t.bar_date AS t_bar_date, s.symbol AS s_symbol, s.bar_date AS s_bar_date,
         t.open AS t_open, s.open AS s_open, t.high AS t_high, s.high AS s_high, t.low AS t_low, s.low AS s_low, t.close AS t_close, s.close AS s_close, t.volume AS t_volume, s.volume AS s_volume, t.dividends AS t_dividends, s.dividends AS s_dividends, t.splits AS t_splits, s.splits AS s_splits, t.prev_close AS t_prev_close, s.prev_close AS s_prev_close, t.return_abs AS t_return_abs, s.return_abs AS s_return_abs, t.return_pct AS t_return_pct, s.return_pct AS s_return_pct,
         t.load_date AS t_load_date, s.load_date AS s_load_date, t.ingested_at AS t_ingested_at,
         s.ingested_at AS s_ingested_at,
         t.symbol IS NULL OR (s.symbol IS NOT NULL AND NOT (t.open IS NOT DISTINCT FROM s.open AND t.high IS NOT DISTINCT FROM s.high AND t.low IS NOT DISTINCT FROM s.low AND t.close IS NOT DISTINCT FROM s.close AND t.volume IS NOT DISTINCT FROM s.volume AND t.dividends IS NOT DISTINCT FROM s.dividends AND t.splits IS NOT DISTINCT FROM s.splits AND t.prev_close IS NOT DISTINCT FROM s.prev_close AND t.return_abs IS NOT DISTINCT FROM s.return_abs AND t.return_pct IS NOT DISTINCT FROM s.return_pct)) AS upd
  FROM run_r00 t FULL OUTER JOIN run_r01 s ON t.symbol = s.symbol AND t.bar_date = s.bar_date
),
state_01 AS (
  SELECT coalesce(s_symbol, t_symbol) AS symbol, coalesce(s_bar_date, t_bar_date) AS bar_date,
         CASE WHEN upd THEN s_open ELSE t_open END AS open, CASE WHEN upd THEN s_high ELSE t_high END AS high, CASE WHEN upd THEN s_low ELSE t_low END AS low, CASE WHEN upd THEN s_close ELSE t_close END AS close, CASE WHEN upd THEN s_volume ELSE t_volume END AS volume, CASE WHEN upd THEN s_dividends ELSE t_dividends END AS dividends, CASE WHEN upd THEN s_splits ELSE t_splits END AS splits, CASE WHEN upd THEN s_prev_close ELSE t_prev_close END AS prev_close, CASE WHEN upd THEN s_return_abs ELSE t_return_abs END AS return_abs, CASE WHEN upd THEN s_return_pct ELSE t_return_pct END AS return_pct,
         CASE WHEN t_symbol IS NULL THEN s_load_date ELSE t_load_date END AS load_date,
         CASE WHEN upd THEN s_ingested_at ELSE t_ingested_at END AS ingested_at
  FROM state_01_j
),
uni_r02 AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2024-09-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
b_r02 AS (
  SELECT cur.* FROM cur JOIN choice USING (symbol)
  WHERE cur.symbol IN (SELECT symbol FROM uni_r02) AND (cur.bar_interval = '1d' OR choice.has_daily = 0)
    AND cur.bar_date >= DATE '2014-09-04' AND cur.bar_date < DATE '2024-09-01'
),
m_r02 AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_r02 GROUP BY 1, 2
),
l_r02 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_r02),
run_r02 AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2024-08-31' AS load_date, TIMESTAMPTZ '2024-09-01 02:30:00+00' AS ingested_at
  FROM l_r02
),
state_02_j AS (
  SELECT t.symbol AS t_symbol, t.bar_date AS t_bar_date, s.symbol AS s_symbol, s.bar_date AS s_bar_date,
         t.open AS t_open, s.open AS s_open, t.high AS t_high, s.high AS s_high, t.low AS t_low, s.low AS s_low, t.close AS t_close, s.close AS s_close, t.volume AS t_volume, s.volume AS s_volume, t.dividends AS t_dividends, s.dividends AS s_dividends, t.splits AS t_splits, s.splits AS s_splits, t.prev_close AS t_prev_close, s.prev_close AS s_prev_close, t.return_abs AS t_return_abs, s.return_abs AS s_return_abs, t.return_pct AS t_return_pct, s.return_pct AS s_return_pct,
         t.load_date AS t_load_date, s.load_date AS s_load_date, t.ingested_at AS t_ingested_at,
         s.ingested_at AS s_ingested_at,
         t.symbol IS NULL OR (s.symbol IS NOT NULL AND NOT (t.open IS NOT DISTINCT FROM s.open AND t.high IS NOT DISTINCT FROM s.high AND t.low IS NOT DISTINCT FROM s.low AND t.close IS NOT DISTINCT FROM s.close AND t.volume IS NOT DISTINCT FROM s.volume AND t.dividends IS NOT DISTINCT FROM s.dividends AND t.splits IS NOT DISTINCT FROM s.splits AND t.prev_close IS NOT DISTINCT FROM s.prev_close AND t.return_abs IS NOT DISTINCT FROM s.return_abs AND t.return_pct IS NOT DISTINCT FROM s.return_pct)) AS upd
  FROM state_01 t FULL OUTER JOIN run_r02 s ON t.symbol = s.symbol AND t.bar_date = s.bar_date
),
state_02 AS (
  SELECT coalesce(s_symbol, t_symbol) AS symbol, coalesce(s_bar_date, t_bar_date) AS bar_date,
         CASE WHEN upd THEN s_open ELSE t_open END AS open, CASE WHEN upd THEN s_high ELSE t_high END AS high, CASE WHEN upd THEN s_low ELSE t_low END AS low, CASE WHEN upd THEN s_close ELSE t_close END AS close, CASE WHEN upd THEN s_volume ELSE t_volume END AS volume, CASE WHEN upd THEN s_dividends ELSE t_dividends END AS dividends, CASE WHEN upd THEN s_splits ELSE t_splits END AS splits, CASE WHEN upd THEN s_prev_close ELSE t_prev_close END AS prev_close, CASE WHEN upd THEN s_return_abs ELSE t_return_abs END AS return_abs, CASE WHEN upd THEN s_return_pct ELSE t_return_pct END AS return_pct,
         CASE WHEN t_symbol IS NULL THEN s_load_date ELSE t_load_date END AS load_date,
         CASE WHEN upd THEN s_ingested_at ELSE t_ingested_at END AS ingested_at
  FROM state_02_j
),
uni_r03 AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2024-10-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
b_r03 AS (
  SELECT cur.* FROM cur JOIN choice USING (symbol)
  WHERE cur.symbol IN (SELECT symbol FROM uni_r03) AND (cur.bar_interval = '1d' OR choice.has_daily = 0)
    AND cur.bar_date >= DATE '2014-10-04' AND cur.bar_date < DATE '2024-10-01'
),
m_r03 AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_r03 GROUP BY 1, 2
),
l_r03 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_r03),
run_r03 AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2024-09-30' AS load_date, TIMESTAMPTZ '2024-10-01 02:30:00+00' AS ingested_at
  FROM l_r03
),
state_03_j AS (
  SELECT t.symbol AS t_symbol, t.bar_date AS t_bar_date, s.symbol AS s_symbol, s.bar_date AS s_bar_date,
         t.open AS t_open, s.open AS s_open, t.high AS t_high, s.high AS s_high, t.low AS t_low, s.low AS s_low, t.close AS t_close, s.close AS s_close, t.volume AS t_volume, s.volume AS s_volume, t.dividends AS t_dividends, s.dividends AS s_dividends, t.splits AS t_splits, s.splits AS s_splits, t.prev_close AS t_prev_close, s.prev_close AS s_prev_close, t.return_abs AS t_return_abs, s.return_abs AS s_return_abs, t.return_pct AS t_return_pct, s.return_pct AS s_return_pct,
         t.load_date AS t_load_date, s.load_date AS s_load_date, t.ingested_at AS t_ingested_at,
         s.ingested_at AS s_ingested_at,
         t.symbol IS NULL OR (s.symbol IS NOT NULL AND NOT (t.open IS NOT DISTINCT FROM s.open AND t.high IS NOT DISTINCT FROM s.high AND t.low IS NOT DISTINCT FROM s.low AND t.close IS NOT DISTINCT FROM s.close AND t.volume IS NOT DISTINCT FROM s.volume AND t.dividends IS NOT DISTINCT FROM s.dividends AND t.splits IS NOT DISTINCT FROM s.splits AND t.prev_close IS NOT DISTINCT FROM s.prev_close AND t.return_abs IS NOT DISTINCT FROM s.return_abs AND t.return_pct IS NOT DISTINCT FROM s.return_pct)) AS upd
  FROM state_02 t FULL OUTER JOIN run_r03 s ON t.symbol = s.symbol AND t.bar_date = s.bar_date
),
state_03 AS (
  SELECT coalesce(s_symbol, t_symbol) AS symbol, coalesce(s_bar_date, t_bar_date) AS bar_date,
         CASE WHEN upd THEN s_open ELSE t_open END AS open, CASE WHEN upd THEN s_high ELSE t_high END AS high, CASE WHEN upd THEN s_low ELSE t_low END AS low, CASE WHEN upd THEN s_close ELSE t_close END AS close, CASE WHEN upd THEN s_volume ELSE t_volume END AS volume, CASE WHEN upd THEN s_dividends ELSE t_dividends END AS dividends, CASE WHEN upd THEN s_splits ELSE t_splits END AS splits, CASE WHEN upd THEN s_prev_close ELSE t_prev_close END AS prev_close, CASE WHEN upd THEN s_return_abs ELSE t_return_abs END AS return_abs, CASE WHEN upd THEN s_return_pct ELSE t_return_pct END AS return_pct,
         CASE WHEN t_symbol IS NULL THEN s_load_date ELSE t_load_date END AS load_date,
         CASE WHEN upd THEN s_ingested_at ELSE t_ingested_at END AS ingested_at
  FROM state_03_j
),
uni_r04 AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2024-11-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
b_r04 AS (
  SELECT cur.* FROM cur JOIN choice USING (symbol)
  WHERE cur.symbol IN (SELECT symbol FROM uni_r04) AND (cur.bar_interval = '1d' OR choice.has_daily = 0)
    AND cur.bar_date >= DATE '2014-11-04' AND cur.bar_date < DATE '2024-11-01'
),
m_r04 AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_r04 GROUP BY 1, 2
),
l_r04 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_r04),
run_r04 AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2024-10-31' AS load_date, TIMESTAMPTZ '2024-11-01 02:30:00+00' AS ingested_at
  FROM l_r04
),
state_04_j AS (
  SELECT t.symbol AS t_symbol, t.bar_date AS t_bar_date, s.symbol AS s_symbol, s.bar_date AS s_bar_date,
         t.open AS t_open, s.open AS s_open, t.high AS t_high, s.high AS s_high, t.low AS t_low, s.low AS s_low, t.close AS t_close, s.close AS s_close, t.volume AS t_volume, s.volume AS s_volume, t.dividends AS t_dividends, s.dividends AS s_dividends, t.splits AS t_splits, s.splits AS s_splits, t.prev_close AS t_prev_close, s.prev_close AS s_prev_close, t.return_abs AS t_return_abs, s.return_abs AS s_return_abs, t.return_pct AS t_return_pct, s.return_pct AS s_return_pct,
         t.load_date AS t_load_date, s.load_date AS s_load_date, t.ingested_at AS t_ingested_at,
         s.ingested_at AS s_ingested_at,
         t.symbol IS NULL OR (s.symbol IS NOT NULL AND NOT (t.open IS NOT DISTINCT FROM s.open AND t.high IS NOT DISTINCT FROM s.high AND t.low IS NOT DISTINCT FROM s.low AND t.close IS NOT DISTINCT FROM s.close AND t.volume IS NOT DISTINCT FROM s.volume AND t.dividends IS NOT DISTINCT FROM s.dividends AND t.splits IS NOT DISTINCT FROM s.splits AND t.prev_close IS NOT DISTINCT FROM s.prev_close AND t.return_abs IS NOT DISTINCT FROM s.return_abs AND t.return_pct IS NOT DISTINCT FROM s.return_pct)) AS upd
  FROM state_03 t FULL OUTER JOIN run_r04 s ON t.symbol = s.symbol AND t.bar_date = s.bar_date
),
state_04 AS (
  SELECT coalesce(s_symbol, t_symbol) AS symbol, coalesce(s_bar_date, t_bar_date) AS bar_date,
         CASE WHEN upd THEN s_open ELSE t_open END AS open, CASE WHEN upd THEN s_high ELSE t_high END AS high, CASE WHEN upd THEN s_low ELSE t_low END AS low, CASE WHEN upd THEN s_close ELSE t_close END AS close, CASE WHEN upd THEN s_volume ELSE t_volume END AS volume, CASE WHEN upd THEN s_dividends ELSE t_dividends END AS dividends, CASE WHEN upd THEN s_splits ELSE t_splits END AS splits, CASE WHEN upd THEN s_prev_close ELSE t_prev_close END AS prev_close, CASE WHEN upd THEN s_return_abs ELSE t_return_abs END AS return_abs, CASE WHEN upd THEN s_return_pct ELSE t_return_pct END AS return_pct,
         CASE WHEN t_symbol IS NULL THEN s_load_date ELSE t_load_date END AS load_date,
         CASE WHEN upd THEN s_ingested_at ELSE t_ingested_at END AS ingested_at
  FROM state_04_j
),
uni_r05 AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2024-12-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
b_r05 AS (
  SELECT cur.* FROM cur JOIN choice USING (symbol)
  WHERE cur.symbol IN (SELECT symbol FROM uni_r05) AND (cur.bar_interval = '1d' OR choice.has_daily = 0)
    AND cur.bar_date >= DATE '2014-12-04' AND cur.bar_date < DATE '2024-12-01'
),
m_r05 AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_r05 GROUP BY 1, 2
),
l_r05 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_r05),
run_r05 AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2024-11-30' AS load_date, TIMESTAMPTZ '2024-12-01 02:30:00+00' AS ingested_at
  FROM l_r05
),
state_05_j AS (
  SELECT t.symbol AS t_symbol, t.bar_date AS t_bar_date, s.symbol AS s_symbol, s.bar_date AS s_bar_date,
         t.open AS t_open, s.open AS s_open, t.high AS t_high, s.high AS s_high, t.low AS t_low, s.low AS s_low, t.close AS t_close, s.close AS s_close, t.volume AS t_volume, s.volume AS s_volume, t.dividends AS t_dividends, s.dividends AS s_dividends, t.splits AS t_splits, s.splits AS s_splits, t.prev_close AS t_prev_close, s.prev_close AS s_prev_close, t.return_abs AS t_return_abs, s.return_abs AS s_return_abs, t.return_pct AS t_return_pct, s.return_pct AS s_return_pct,
         t.load_date AS t_load_date, s.load_date AS s_load_date, t.ingested_at AS t_ingested_at,
         s.ingested_at AS s_ingested_at,
         t.symbol IS NULL OR (s.symbol IS NOT NULL AND NOT (t.open IS NOT DISTINCT FROM s.open AND t.high IS NOT DISTINCT FROM s.high AND t.low IS NOT DISTINCT FROM s.low AND t.close IS NOT DISTINCT FROM s.close AND t.volume IS NOT DISTINCT FROM s.volume AND t.dividends IS NOT DISTINCT FROM s.dividends AND t.splits IS NOT DISTINCT FROM s.splits AND t.prev_close IS NOT DISTINCT FROM s.prev_close AND t.return_abs IS NOT DISTINCT FROM s.return_abs AND t.return_pct IS NOT DISTINCT FROM s.return_pct)) AS upd
  FROM state_04 t FULL OUTER JOIN run_r05 s ON t.symbol = s.symbol AND t.bar_date = s.bar_date
),
state_05 AS (
  SELECT coalesce(s_symbol, t_symbol) AS symbol, coalesce(s_bar_date, t_bar_date) AS bar_date,
         CASE WHEN upd THEN s_open ELSE t_open END AS open, CASE WHEN upd THEN s_high ELSE t_high END AS high, CASE WHEN upd THEN s_low ELSE t_low END AS low, CASE WHEN upd THEN s_close ELSE t_close END AS close, CASE WHEN upd THEN s_volume ELSE t_volume END AS volume, CASE WHEN upd THEN s_dividends ELSE t_dividends END AS dividends, CASE WHEN upd THEN s_splits ELSE t_splits END AS splits, CASE WHEN upd THEN s_prev_close ELSE t_prev_close END AS prev_close, CASE WHEN upd THEN s_return_abs ELSE t_return_abs END AS return_abs, CASE WHEN upd THEN s_return_pct ELSE t_return_pct END AS return_pct,
         CASE WHEN t_symbol IS NULL THEN s_load_date ELSE t_load_date END AS load_date,
         CASE WHEN upd THEN s_ingested_at ELSE t_ingested_at END AS ingested_at
  FROM state_05_j
),
uni_r06 AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2025-01-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
b_r06 AS (
  SELECT cur.* FROM cur JOIN choice USING (symbol)
  WHERE cur.symbol IN (SELECT symbol FROM uni_r06) AND (cur.bar_interval = '1d' OR choice.has_daily = 0)
    AND cur.bar_date >= DATE '2015-01-04' AND cur.bar_date < DATE '2025-01-01'
),
m_r06 AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_r06 GROUP BY 1, 2
),
l_r06 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_r06),
run_r06 AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2024-12-31' AS load_date, TIMESTAMPTZ '2025-01-01 02:30:00+00' AS ingested_at
  FROM l_r06
),
state_06_j AS (
  SELECT t.symbol AS t_symbol, t.bar_date AS t_bar_date, s.symbol AS s_symbol, s.bar_date AS s_bar_date,
         t.open AS t_open, s.open AS s_open, t.high AS t_high, s.high AS s_high, t.low AS t_low, s.low AS s_low, t.close AS t_close, s.close AS s_close, t.volume AS t_volume, s.volume AS s_volume, t.dividends AS t_dividends, s.dividends AS s_dividends, t.splits AS t_splits, s.splits AS s_splits, t.prev_close AS t_prev_close, s.prev_close AS s_prev_close, t.return_abs AS t_return_abs, s.return_abs AS s_return_abs, t.return_pct AS t_return_pct, s.return_pct AS s_return_pct,
         t.load_date AS t_load_date, s.load_date AS s_load_date, t.ingested_at AS t_ingested_at,
         s.ingested_at AS s_ingested_at,
         t.symbol IS NULL OR (s.symbol IS NOT NULL AND NOT (t.open IS NOT DISTINCT FROM s.open AND t.high IS NOT DISTINCT FROM s.high AND t.low IS NOT DISTINCT FROM s.low AND t.close IS NOT DISTINCT FROM s.close AND t.volume IS NOT DISTINCT FROM s.volume AND t.dividends IS NOT DISTINCT FROM s.dividends AND t.splits IS NOT DISTINCT FROM s.splits AND t.prev_close IS NOT DISTINCT FROM s.prev_close AND t.return_abs IS NOT DISTINCT FROM s.return_abs AND t.return_pct IS NOT DISTINCT FROM s.return_pct)) AS upd
  FROM state_05 t FULL OUTER JOIN run_r06 s ON t.symbol = s.symbol AND t.bar_date = s.bar_date
),
state_06 AS (
  SELECT coalesce(s_symbol, t_symbol) AS symbol, coalesce(s_bar_date, t_bar_date) AS bar_date,
         CASE WHEN upd THEN s_open ELSE t_open END AS open, CASE WHEN upd THEN s_high ELSE t_high END AS high, CASE WHEN upd THEN s_low ELSE t_low END AS low, CASE WHEN upd THEN s_close ELSE t_close END AS close, CASE WHEN upd THEN s_volume ELSE t_volume END AS volume, CASE WHEN upd THEN s_dividends ELSE t_dividends END AS dividends, CASE WHEN upd THEN s_splits ELSE t_splits END AS splits, CASE WHEN upd THEN s_prev_close ELSE t_prev_close END AS prev_close, CASE WHEN upd THEN s_return_abs ELSE t_return_abs END AS return_abs, CASE WHEN upd THEN s_return_pct ELSE t_return_pct END AS return_pct,
         CASE WHEN t_symbol IS NULL THEN s_load_date ELSE t_load_date END AS load_date,
         CASE WHEN upd THEN s_ingested_at ELSE t_ingested_at END AS ingested_at
  FROM state_06_j
),
uni_r07 AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2025-02-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
b_r07 AS (
  SELECT cur.* FROM cur JOIN choice USING (symbol)
  WHERE cur.symbol IN (SELECT symbol FROM uni_r07) AND (cur.bar_interval = '1d' OR choice.has_daily = 0)
    AND cur.bar_date >= DATE '2015-02-04' AND cur.bar_date < DATE '2025-02-01'
),
m_r07 AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_r07 GROUP BY 1, 2
),
l_r07 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_r07),
run_r07 AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2025-01-31' AS load_date, TIMESTAMPTZ '2025-02-01 02:30:00+00' AS ingested_at
  FROM l_r07
),
state_07_j AS (
  SELECT t.symbol AS t_symbol, t.bar_date AS t_bar_date, s.symbol AS s_symbol, s.bar_date AS s_bar_date,
         t.open AS t_open, s.open AS s_open, t.high AS t_high, s.high AS s_high, t.low AS t_low, s.low AS s_low, t.close AS t_close, s.close AS s_close, t.volume AS t_volume, s.volume AS s_volume, t.dividends AS t_dividends, s.dividends AS s_dividends, t.splits AS t_splits, s.splits AS s_splits, t.prev_close AS t_prev_close, s.prev_close AS s_prev_close, t.return_abs AS t_return_abs, s.return_abs AS s_return_abs, t.return_pct AS t_return_pct, s.return_pct AS s_return_pct,
         t.load_date AS t_load_date, s.load_date AS s_load_date, t.ingested_at AS t_ingested_at,
         s.ingested_at AS s_ingested_at,
         t.symbol IS NULL OR (s.symbol IS NOT NULL AND NOT (t.open IS NOT DISTINCT FROM s.open AND t.high IS NOT DISTINCT FROM s.high AND t.low IS NOT DISTINCT FROM s.low AND t.close IS NOT DISTINCT FROM s.close AND t.volume IS NOT DISTINCT FROM s.volume AND t.dividends IS NOT DISTINCT FROM s.dividends AND t.splits IS NOT DISTINCT FROM s.splits AND t.prev_close IS NOT DISTINCT FROM s.prev_close AND t.return_abs IS NOT DISTINCT FROM s.return_abs AND t.return_pct IS NOT DISTINCT FROM s.return_pct)) AS upd
  FROM state_06 t FULL OUTER JOIN run_r07 s ON t.symbol = s.symbol AND t.bar_date = s.bar_date
),
state_07 AS (
  SELECT coalesce(s_symbol, t_symbol) AS symbol, coalesce(s_bar_date, t_bar_date) AS bar_date,
         CASE WHEN upd THEN s_open ELSE t_open END AS open, CASE WHEN upd THEN s_high ELSE t_high END AS high, CASE WHEN upd THEN s_low ELSE t_low END AS low, CASE WHEN upd THEN s_close ELSE t_close END AS close, CASE WHEN upd THEN s_volume ELSE t_volume END AS volume, CASE WHEN upd THEN s_dividends ELSE t_dividends END AS dividends, CASE WHEN upd THEN s_splits ELSE t_splits END AS splits, CASE WHEN upd THEN s_prev_close ELSE t_prev_close END AS prev_close, CASE WHEN upd THEN s_return_abs ELSE t_return_abs END AS return_abs, CASE WHEN upd THEN s_return_pct ELSE t_return_pct END AS return_pct,
         CASE WHEN t_symbol IS NULL THEN s_load_date ELSE t_load_date END AS load_date,
         CASE WHEN upd THEN s_ingested_at ELSE t_ingested_at END AS ingested_at
  FROM state_07_j
),
uni_r08 AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2025-03-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
b_r08 AS (
  SELECT cur.* FROM cur JOIN choice USING (symbol)
  WHERE cur.symbol IN (SELECT symbol FROM uni_r08) AND (cur.bar_interval = '1d' OR choice.has_daily = 0)
    AND cur.bar_date >= DATE '2015-03-04' AND cur.bar_date < DATE '2025-03-01'
),
m_r08 AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_r08 GROUP BY 1, 2
),
l_r08 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_r08),
run_r08 AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2025-02-28' AS load_date, TIMESTAMPTZ '2025-03-01 02:30:00+00' AS ingested_at
  FROM l_r08
),
state_08_j AS (
  SELECT t.symbol AS t_symbol, t.bar_date AS t_bar_date, s.symbol AS s_symbol, s.bar_date AS s_bar_date,
         t.open AS t_open, s.open AS s_open, t.high AS t_high, s.high AS s_high, t.low AS t_low, s.low AS s_low, t.close AS t_close, s.close AS s_close, t.volume AS t_volume, s.volume AS s_volume, t.dividends AS t_dividends, s.dividends AS s_dividends, t.splits AS t_splits, s.splits AS s_splits, t.prev_close AS t_prev_close, s.prev_close AS s_prev_close, t.return_abs AS t_return_abs, s.return_abs AS s_return_abs, t.return_pct AS t_return_pct, s.return_pct AS s_return_pct,
         t.load_date AS t_load_date, s.load_date AS s_load_date, t.ingested_at AS t_ingested_at,
         s.ingested_at AS s_ingested_at,
         t.symbol IS NULL OR (s.symbol IS NOT NULL AND NOT (t.open IS NOT DISTINCT FROM s.open AND t.high IS NOT DISTINCT FROM s.high AND t.low IS NOT DISTINCT FROM s.low AND t.close IS NOT DISTINCT FROM s.close AND t.volume IS NOT DISTINCT FROM s.volume AND t.dividends IS NOT DISTINCT FROM s.dividends AND t.splits IS NOT DISTINCT FROM s.splits AND t.prev_close IS NOT DISTINCT FROM s.prev_close AND t.return_abs IS NOT DISTINCT FROM s.return_abs AND t.return_pct IS NOT DISTINCT FROM s.return_pct)) AS upd
  FROM state_07 t FULL OUTER JOIN run_r08 s ON t.symbol = s.symbol AND t.bar_date = s.bar_date
),
state_08 AS (
  SELECT coalesce(s_symbol, t_symbol) AS symbol, coalesce(s_bar_date, t_bar_date) AS bar_date,
         CASE WHEN upd THEN s_open ELSE t_open END AS open, CASE WHEN upd THEN s_high ELSE t_high END AS high, CASE WHEN upd THEN s_low ELSE t_low END AS low, CASE WHEN upd THEN s_close ELSE t_close END AS close, CASE WHEN upd THEN s_volume ELSE t_volume END AS volume, CASE WHEN upd THEN s_dividends ELSE t_dividends END AS dividends, CASE WHEN upd THEN s_splits ELSE t_splits END AS splits, CASE WHEN upd THEN s_prev_close ELSE t_prev_close END AS prev_close, CASE WHEN upd THEN s_return_abs ELSE t_return_abs END AS return_abs, CASE WHEN upd THEN s_return_pct ELSE t_return_pct END AS return_pct,
         CASE WHEN t_symbol IS NULL THEN s_load_date ELSE t_load_date END AS load_date,
         CASE WHEN upd THEN s_ingested_at ELSE t_ingested_at END AS ingested_at
  FROM state_08_j
),
uni_r09 AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2025-04-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
b_r09 AS (
  SELECT cur.* FROM cur JOIN choice USING (symbol)
  WHERE cur.symbol IN (SELECT symbol FROM uni_r09) AND (cur.bar_interval = '1d' OR choice.has_daily = 0)
    AND cur.bar_date >= DATE '2015-04-04' AND cur.bar_date < DATE '2025-04-01'
),
m_r09 AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_r09 GROUP BY 1, 2
),
l_r09 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_r09),
run_r09 AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2025-03-31' AS load_date, TIMESTAMPTZ '2025-04-01 02:30:00+00' AS ingested_at
  FROM l_r09
),
state_09_j AS (
  SELECT t.symbol AS t_symbol, t.bar_date AS t_bar_date, s.symbol AS s_symbol, s.bar_date AS s_bar_date,
         t.open AS t_open, s.open AS s_open, t.high AS t_high, s.high AS s_high, t.low AS t_low, s.low AS s_low, t.close AS t_close, s.close AS s_close, t.volume AS t_volume, s.volume AS s_volume, t.dividends AS t_dividends, s.dividends AS s_dividends, t.splits AS t_splits, s.splits AS s_splits, t.prev_close AS t_prev_close, s.prev_close AS s_prev_close, t.return_abs AS t_return_abs, s.return_abs AS s_return_abs, t.return_pct AS t_return_pct, s.return_pct AS s_return_pct,
         t.load_date AS t_load_date, s.load_date AS s_load_date, t.ingested_at AS t_ingested_at,
         s.ingested_at AS s_ingested_at,
         t.symbol IS NULL OR (s.symbol IS NOT NULL AND NOT (t.open IS NOT DISTINCT FROM s.open AND t.high IS NOT DISTINCT FROM s.high AND t.low IS NOT DISTINCT FROM s.low AND t.close IS NOT DISTINCT FROM s.close AND t.volume IS NOT DISTINCT FROM s.volume AND t.dividends IS NOT DISTINCT FROM s.dividends AND t.splits IS NOT DISTINCT FROM s.splits AND t.prev_close IS NOT DISTINCT FROM s.prev_close AND t.return_abs IS NOT DISTINCT FROM s.return_abs AND t.return_pct IS NOT DISTINCT FROM s.return_pct)) AS upd
  FROM state_08 t FULL OUTER JOIN run_r09 s ON t.symbol = s.symbol AND t.bar_date = s.bar_date
),
state_09 AS (
  SELECT coalesce(s_symbol, t_symbol) AS symbol, coalesce(s_bar_date, t_bar_date) AS bar_date,
         CASE WHEN upd THEN s_open ELSE t_open END AS open, CASE WHEN upd THEN s_high ELSE t_high END AS high, CASE WHEN upd THEN s_low ELSE t_low END AS low, CASE WHEN upd THEN s_close ELSE t_close END AS close, CASE WHEN upd THEN s_volume ELSE t_volume END AS volume, CASE WHEN upd THEN s_dividends ELSE t_dividends END AS dividends, CASE WHEN upd THEN s_splits ELSE t_splits END AS splits, CASE WHEN upd THEN s_prev_close ELSE t_prev_close END AS prev_close, CASE WHEN upd THEN s_return_abs ELSE t_return_abs END AS return_abs, CASE WHEN upd THEN s_return_pct ELSE t_return_pct END AS return_pct,
         CASE WHEN t_symbol IS NULL THEN s_load_date ELSE t_load_date END AS load_date,
         CASE WHEN upd THEN s_ingested_at ELSE t_ingested_at END AS ingested_at
  FROM state_09_j
),
uni_r10 AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2025-05-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
b_r10 AS (
  SELECT cur.* FROM cur JOIN choice USING (symbol)
  WHERE cur.symbol IN (SELECT symbol FROM uni_r10) AND (cur.bar_interval = '1d' OR choice.has_daily = 0)
    AND cur.bar_date >= DATE '2015-05-04' AND cur.bar_date < DATE '2025-05-01'
),
m_r10 AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_r10 GROUP BY 1, 2
),
l_r10 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_r10),
run_r10 AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2025-04-30' AS load_date, TIMESTAMPTZ '2025-05-01 02:30:00+00' AS ingested_at
  FROM l_r10
),
state_10_j AS (
  SELECT t.symbol AS t_symbol, t.bar_date AS t_bar_date, s.symbol AS s_symbol, s.bar_date AS s_bar_date,
         t.open AS t_open, s.open AS s_open, t.high AS t_high, s.high AS s_high, t.low AS t_low, s.low AS s_low, t.close AS t_close, s.close AS s_close, t.volume AS t_volume, s.volume AS s_volume, t.dividends AS t_dividends, s.dividends AS s_dividends, t.splits AS t_splits, s.splits AS s_splits, t.prev_close AS t_prev_close, s.prev_close AS s_prev_close, t.return_abs AS t_return_abs, s.return_abs AS s_return_abs, t.return_pct AS t_return_pct, s.return_pct AS s_return_pct,
         t.load_date AS t_load_date, s.load_date AS s_load_date, t.ingested_at AS t_ingested_at,
         s.ingested_at AS s_ingested_at,
         t.symbol IS NULL OR (s.symbol IS NOT NULL AND NOT (t.open IS NOT DISTINCT FROM s.open AND t.high IS NOT DISTINCT FROM s.high AND t.low IS NOT DISTINCT FROM s.low AND t.close IS NOT DISTINCT FROM s.close AND t.volume IS NOT DISTINCT FROM s.volume AND t.dividends IS NOT DISTINCT FROM s.dividends AND t.splits IS NOT DISTINCT FROM s.splits AND t.prev_close IS NOT DISTINCT FROM s.prev_close AND t.return_abs IS NOT DISTINCT FROM s.return_abs AND t.return_pct IS NOT DISTINCT FROM s.return_pct)) AS upd
  FROM state_09 t FULL OUTER JOIN run_r10 s ON t.symbol = s.symbol AND t.bar_date = s.bar_date
),
state_10 AS (
  SELECT coalesce(s_symbol, t_symbol) AS symbol, coalesce(s_bar_date, t_bar_date) AS bar_date,
         CASE WHEN upd THEN s_open ELSE t_open END AS open, CASE WHEN upd THEN s_high ELSE t_high END AS high, CASE WHEN upd THEN s_low ELSE t_low END AS low, CASE WHEN upd THEN s_close ELSE t_close END AS close, CASE WHEN upd THEN s_volume ELSE t_volume END AS volume, CASE WHEN upd THEN s_dividends ELSE t_dividends END AS dividends, CASE WHEN upd THEN s_splits ELSE t_splits END AS splits, CASE WHEN upd THEN s_prev_close ELSE t_prev_close END AS prev_close, CASE WHEN upd THEN s_return_abs ELSE t_return_abs END AS return_abs, CASE WHEN upd THEN s_return_pct ELSE t_return_pct END AS return_pct,
         CASE WHEN t_symbol IS NULL THEN s_load_date ELSE t_load_date END AS load_date,
         CASE WHEN upd THEN s_ingested_at ELSE t_ingested_at END AS ingested_at
  FROM state_10_j
),
uni_r11 AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2025-06-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
b_r11 AS (
  SELECT cur.* FROM cur JOIN choice USING (symbol)
  WHERE cur.symbol IN (SELECT symbol FROM uni_r11) AND (cur.bar_interval = '1d' OR choice.has_daily = 0)
    AND cur.bar_date >= DATE '2015-06-04' AND cur.bar_date < DATE '2025-06-01'
),
m_r11 AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_r11 GROUP BY 1, 2
),
l_r11 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_r11),
run_r11 AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2025-05-31' AS load_date, TIMESTAMPTZ '2025-06-01 02:30:00+00' AS ingested_at
  FROM l_r11
),
state_11_j AS (
  SELECT t.symbol AS t_symbol, t.bar_date AS t_bar_date, s.symbol AS s_symbol, s.bar_date AS s_bar_date,
         t.open AS t_open, s.open AS s_open, t.high AS t_high, s.high AS s_high, t.low AS t_low, s.low AS s_low, t.close AS t_close, s.close AS s_close, t.volume AS t_volume, s.volume AS s_volume, t.dividends AS t_dividends, s.dividends AS s_dividends, t.splits AS t_splits, s.splits AS s_splits, t.prev_close AS t_prev_close, s.prev_close AS s_prev_close, t.return_abs AS t_return_abs, s.return_abs AS s_return_abs, t.return_pct AS t_return_pct, s.return_pct AS s_return_pct,
         t.load_date AS t_load_date, s.load_date AS s_load_date, t.ingested_at AS t_ingested_at,
         s.ingested_at AS s_ingested_at,
         t.symbol IS NULL OR (s.symbol IS NOT NULL AND NOT (t.open IS NOT DISTINCT FROM s.open AND t.high IS NOT DISTINCT FROM s.high AND t.low IS NOT DISTINCT FROM s.low AND t.close IS NOT DISTINCT FROM s.close AND t.volume IS NOT DISTINCT FROM s.volume AND t.dividends IS NOT DISTINCT FROM s.dividends AND t.splits IS NOT DISTINCT FROM s.splits AND t.prev_close IS NOT DISTINCT FROM s.prev_close AND t.return_abs IS NOT DISTINCT FROM s.return_abs AND t.return_pct IS NOT DISTINCT FROM s.return_pct)) AS upd
  FROM state_10 t FULL OUTER JOIN run_r11 s ON t.symbol = s.symbol AND t.bar_date = s.bar_date
),
state_11 AS (
  SELECT coalesce(s_symbol, t_symbol) AS symbol, coalesce(s_bar_date, t_bar_date) AS bar_date,
         CASE WHEN upd THEN s_open ELSE t_open END AS open, CASE WHEN upd THEN s_high ELSE t_high END AS high, CASE WHEN upd THEN s_low ELSE t_low END AS low, CASE WHEN upd THEN s_close ELSE t_close END AS close, CASE WHEN upd THEN s_volume ELSE t_volume END AS volume, CASE WHEN upd THEN s_dividends ELSE t_dividends END AS dividends, CASE WHEN upd THEN s_splits ELSE t_splits END AS splits, CASE WHEN upd THEN s_prev_close ELSE t_prev_close END AS prev_close, CASE WHEN upd THEN s_return_abs ELSE t_return_abs END AS return_abs, CASE WHEN upd THEN s_return_pct ELSE t_return_pct END AS return_pct,
         CASE WHEN t_symbol IS NULL THEN s_load_date ELSE t_load_date END AS load_date,
         CASE WHEN upd THEN s_ingested_at ELSE t_ingested_at END AS ingested_at
  FROM state_11_j
),
uni_r12 AS (
  SELECT DISTINCT symbol FROM (
    SELECT s.symbol, s.volume, s.list_name, s.position FROM screen_quotes s
    JOIN (SELECT screen_id FROM quote_screens
          WHERE screen = 'most_actives' AND fetched_at <= TIMESTAMPTZ '2025-07-01 02:30:00+00'
            AND screen_id NOT IN (SELECT screen_id FROM screen_quarantine)
          ORDER BY fetched_at DESC, screen_id LIMIT 1) c USING (screen_id)
    WHERE s.symbol IS NOT NULL
    ORDER BY s.volume DESC NULLS LAST, s.symbol, s.list_name, s.position LIMIT 200)
),
b_r12 AS (
  SELECT cur.* FROM cur JOIN choice USING (symbol)
  WHERE cur.symbol IN (SELECT symbol FROM uni_r12) AND (cur.bar_interval = '1d' OR choice.has_daily = 0)
    AND cur.bar_date >= DATE '2015-07-04' AND cur.bar_date < DATE '2025-07-01'
),
m_r12 AS (
  SELECT symbol, CAST(date_trunc('month', bar_date) AS DATE) AS bar_date,
         first(open ORDER BY bar_time) AS open, max(high) AS high, min(low) AS low,
         first(close ORDER BY bar_time DESC) AS close, CAST(sum(volume) AS BIGINT) AS volume,
         sum(dividends) AS dividends,
         coalesce(product(CASE WHEN stock_splits <> 0 THEN stock_splits END), 0.0) AS splits
  FROM b_r12 GROUP BY 1, 2
),
l_r12 AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close FROM m_r12),
run_r12 AS (
  SELECT symbol, bar_date, open, high, low, close, volume, dividends, splits, prev_close,
         close - prev_close AS return_abs, (close - prev_close) / nullif(prev_close, 0) * 100 AS return_pct,
         '2025-06-30' AS load_date, TIMESTAMPTZ '2025-07-01 02:30:00+00' AS ingested_at
  FROM l_r12
),
state_12_j AS (
  SELECT t.symbol AS t_symbol, t.bar_date AS t_bar_date, s.symbol AS s_symbol, s.bar_date AS s_bar_date,
         t.open AS t_open, s.open AS s_open, t.high AS t_high, s.high AS s_high, t.low AS t_low, s.low AS s_low, t.close AS t_close, s.close AS s_close, t.volume AS t_volume, s.volume AS s_volume, t.dividends AS t_dividends, s.dividends AS s_dividends, t.splits AS t_splits, s.splits AS s_splits, t.prev_close AS t_prev_close, s.prev_close AS s_prev_close, t.return_abs AS t_return_abs, s.return_abs AS s_return_abs, t.return_pct AS t_return_pct, s.return_pct AS s_return_pct,
         t.load_date AS t_load_date, s.load_date AS s_load_date, t.ingested_at AS t_ingested_at,
         s.ingested_at AS s_ingested_at,
         t.symbol IS NULL OR (s.symbol IS NOT NULL AND NOT (t.open IS NOT DISTINCT FROM s.open AND t.high IS NOT DISTINCT FROM s.high AND t.low IS NOT DISTINCT FROM s.low AND t.close IS NOT DISTINCT FROM s.close AND t.volume IS NOT DISTINCT FROM s.volume AND t.dividends IS NOT DISTINCT FROM s.dividends AND t.splits IS NOT DISTINCT FROM s.splits AND t.prev_close IS NOT DISTINCT FROM s.prev_close AND t.return_abs IS NOT DISTINCT FROM s.return_abs AND t.return_pct IS NOT DISTINCT FROM s.return_pct)) AS upd
  FROM state_11 t FULL OUTER JOIN run_r12 s ON t.symbol = s.symbol AND t.bar_date = s.bar_date
),
state_12 AS (
  SELECT coalesce(s_symbol, t_symbol) AS symbol, coalesce(s_bar_date, t_bar_date) AS bar_date,
         CASE WHEN upd THEN s_open ELSE t_open END AS open, CASE WHEN upd THEN s_high ELSE t_high END AS high, CASE WHEN upd THEN s_low ELSE t_low END AS low, CASE WHEN upd THEN s_close ELSE t_close END AS close, CASE WHEN upd THEN s_volume ELSE t_volume END AS volume, CASE WHEN upd THEN s_dividends ELSE t_dividends END AS dividends, CASE WHEN upd THEN s_splits ELSE t_splits END AS splits, CASE WHEN upd THEN s_prev_close ELSE t_prev_close END AS prev_close, CASE WHEN upd THEN s_return_abs ELSE t_return_abs END AS return_abs, CASE WHEN upd THEN s_return_pct ELSE t_return_pct END AS return_pct,
         CASE WHEN t_symbol IS NULL THEN s_load_date ELSE t_load_date END AS load_date,
         CASE WHEN upd THEN s_ingested_at ELSE t_ingested_at END AS ingested_at
  FROM state_12_j
)
SELECT * FROM state_12
