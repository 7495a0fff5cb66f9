-- uses decoding
WITH pairs AS (
  SELECT short_id, to_timestamp((epoch_us(event_ts) // 10000000) * 10) AS w, 'country' AS dim, 'IN' AS k FROM accepted
  UNION ALL
  SELECT short_id, to_timestamp((epoch_us(event_ts) // 10000000) * 10), 'referer', referer FROM accepted
), cells AS (
  SELECT short_id, w, dim, k, count(*) AS n FROM pairs GROUP BY ALL
), blank AS (
  SELECT short_id, w, dim, bool_or(k IS NULL) AS blanked, sum(n) AS total FROM cells GROUP BY ALL
), wmaps AS (
  SELECT b.short_id, b.w, b.dim, b.total,
         CASE WHEN b.blanked THEN '{}'
              ELSE '{' || string_agg(CAST(to_json(c.k) AS VARCHAR) || ':' || c.n, ',' ORDER BY c.k) || '}' END AS j
  FROM blank b JOIN cells c USING (short_id, w, dim)
  GROUP BY b.short_id, b.w, b.dim, b.total, b.blanked
)
SELECT c.short_id, c.w AS window_start, CAST(c.total AS BIGINT) AS "count", c.j AS countries, r.j AS referers
FROM wmaps c JOIN wmaps r ON r.short_id = c.short_id AND r.w = c.w AND r.dim = 'referer'
WHERE c.dim = 'country'
