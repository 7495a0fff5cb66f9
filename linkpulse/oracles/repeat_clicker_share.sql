-- uses decoding
SELECT short_id, CAST(sum(n) AS BIGINT) AS clicks,
       CAST(sum(CASE WHEN ip_address IS NOT NULL AND n >= 2 THEN n ELSE 0 END) AS BIGINT) AS repeat_clicks,
       sum(CASE WHEN ip_address IS NOT NULL AND n >= 2 THEN n ELSE 0 END) / sum(n) AS repeat_share
FROM (SELECT short_id, ip_address, count(*) AS n FROM accepted GROUP BY 1, 2)
GROUP BY 1
