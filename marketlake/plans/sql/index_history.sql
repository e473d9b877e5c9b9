-- Current index bars of every code: newest landing wins, then the largest close;
-- volume truncated toward zero, NULL or NaN volume quarantined.
WITH d AS (SELECT DISTINCT * FROM index_bars),
r AS (
  SELECT *, row_number() OVER (PARTITION BY index_code, bar_time
                               ORDER BY landed_at DESC, close DESC NULLS LAST, adj_close DESC NULLS LAST,
                                        open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
                                        volume DESC NULLS LAST) AS rn
  FROM d
)
SELECT index_code, bar_time, CAST(bar_time AS DATE) AS bar_date, open, high, low, close, adj_close,
       CASE WHEN volume IS NULL OR isnan(volume) THEN NULL ELSE TRY_CAST(trunc(volume) AS BIGINT) END AS volume,
       CASE WHEN volume IS NULL OR isnan(volume) THEN 'quarantined' ELSE 'ok' END AS status
FROM r WHERE rn = 1
