-- uses decoding
WITH clicks AS (
    SELECT short_id, ip_address, long_url FROM accepted
    UNION ALL
    SELECT short_id, ip_address, long_url FROM (SELECT DISTINCT * FROM click_history)
), queries AS (
    SELECT short_id, ip_address,
           '&' || CASE WHEN contains(long_url, '?') THEN split_part(substr(long_url, strpos(long_url, '?') + 1), '#', 1) END || '&' AS q
    FROM clicks
), tags AS (
    SELECT short_id, ip_address,
           CASE WHEN regexp_matches(q, '&utm_source[=&]') THEN regexp_extract(q, '&utm_source(=([^&]*))?&', 2) END AS utm_source,
           CASE WHEN regexp_matches(q, '&utm_medium[=&]') THEN regexp_extract(q, '&utm_medium(=([^&]*))?&', 2) END AS utm_medium,
           CASE WHEN regexp_matches(q, '&utm_campaign[=&]') THEN regexp_extract(q, '&utm_campaign(=([^&]*))?&', 2) END AS utm_campaign
    FROM queries
)
SELECT utm_source, utm_medium, utm_campaign, count(*) AS clicks, count(DISTINCT short_id) AS links,
       count(DISTINCT ip_address) AS visitors
FROM tags GROUP BY 1, 2, 3
