-- uses decoding
SELECT host, count(*) AS clicks, count(DISTINCT short_id) AS links FROM (
  SELECT short_id,
         CASE WHEN strpos(t, '://') > 0 AND regexp_extract(t, '^.*?://([^/?#:]*)', 1, 's') <> ''
              THEN lower(regexp_extract(t, '^.*?://([^/?#:]*)', 1, 's')) END AS host
  FROM (SELECT short_id, regexp_replace(referer, '^\s+|\s+$', '', 'g') AS t FROM accepted))
GROUP BY 1
