-- uses: index_history
-- Index codes in the bars or the catalogue, with bar counts and repeated landings.
WITH codes AS (SELECT index_code FROM index_bars UNION SELECT index_code FROM index_catalogue),
hs AS (
  SELECT index_code, count(*) AS bars, count(*) FILTER (WHERE status = 'quarantined') AS quarantined,
         min(bar_date) AS first_bar_date, max(bar_date) AS last_bar_date
  FROM index_history GROUP BY 1
),
landed AS (SELECT index_code, count(*) AS n FROM index_bars GROUP BY 1),
dist AS (SELECT index_code, count(*) AS n FROM (SELECT DISTINCT * FROM index_bars) GROUP BY 1)
SELECT codes.index_code, c.index_code IS NOT NULL AS in_catalogue, c.index_name,
       coalesce(hs.bars, 0) AS bars, coalesce(hs.quarantined, 0) AS quarantined,
       hs.first_bar_date, hs.last_bar_date,
       coalesce(landed.n, 0) - coalesce(dist.n, 0) AS repeated_rows
FROM codes
LEFT JOIN index_catalogue c ON c.index_code = codes.index_code
LEFT JOIN hs ON hs.index_code = codes.index_code
LEFT JOIN landed ON landed.index_code = codes.index_code
LEFT JOIN dist ON dist.index_code = codes.index_code
