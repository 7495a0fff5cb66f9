-- uses decoding
WITH clicks AS (
    SELECT short_id, referer, user_agent AS a FROM accepted
    UNION ALL SELECT short_id, referer, user_agent FROM (SELECT DISTINCT * FROM click_history)
), valued AS (
    SELECT short_id, nullif(lower(regexp_extract(regexp_replace(referer, '^\s+|\s+$', '', 'g'), '^.*?://([^/?#:]*)', 1, 's')), '') AS site,
           CASE WHEN contains(a, 'iPhone') OR contains(a, 'iPad') THEN 'iOS' WHEN contains(a, 'Android') THEN 'Android'
                WHEN contains(a, 'Windows') THEN 'Windows' WHEN contains(a, 'Macintosh') THEN 'macOS' WHEN contains(a, 'Linux') THEN 'Linux' END AS system,
           CASE WHEN contains(a, 'Edg') THEN 'Edge' WHEN contains(a, 'OPR/') THEN 'Opera' WHEN contains(a, 'Firefox/') THEN 'Firefox'
                WHEN contains(a, 'Chrome/') THEN 'Chrome' WHEN contains(a, 'Safari/') THEN 'Safari' END AS browser
    FROM clicks
), entries AS (
    SELECT short_id, 'site' AS dimension, site AS value FROM valued
    UNION ALL SELECT short_id, 'system', system FROM valued
    UNION ALL SELECT short_id, 'browser', browser FROM valued
)
SELECT short_id, dimension, value, count(*) AS clicks, count(*) / any_value(per_link.n) AS share
FROM entries JOIN (SELECT short_id, count(*) AS n FROM clicks GROUP BY short_id) per_link USING (short_id)
GROUP BY short_id, dimension, value
