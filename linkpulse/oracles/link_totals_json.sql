-- uses decoding
WITH pairs AS (
  SELECT short_id, epoch_us(event_ts) // 10000000 AS w, 'country' AS dim, 'IN' AS k FROM accepted
  UNION ALL
  SELECT short_id, epoch_us(event_ts) // 10000000, 'referer', referer FROM accepted
), cells AS (
  SELECT short_id, w, dim, k, count(*) AS n FROM pairs GROUP BY ALL
), kept AS (
  SELECT * FROM cells QUALIFY NOT bool_or(k IS NULL) OVER (PARTITION BY short_id, w, dim)
), latest AS (
  SELECT short_id, dim, k, arg_max(n, w) AS n FROM kept GROUP BY ALL
), maps AS (
  SELECT short_id, dim, '{' || string_agg(CAST(to_json(k) AS VARCHAR) || ':' || n, ',' ORDER BY k) || '}' AS j
  FROM latest GROUP BY ALL
)
SELECT t.short_id, CAST(t.n AS BIGINT) AS "count", coalesce(c.j, '{}') AS countries, coalesce(r.j, '{}') AS referers
FROM (SELECT short_id, count(*) AS n FROM accepted GROUP BY 1) t
LEFT JOIN maps c ON c.short_id = t.short_id AND c.dim = 'country'
LEFT JOIN maps r ON r.short_id = t.short_id AND r.dim = 'referer'
