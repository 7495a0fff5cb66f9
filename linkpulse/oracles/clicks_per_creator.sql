-- uses decoding
SELECT short_created_by, count(*) AS clicks, count(DISTINCT short_id) AS links
FROM accepted GROUP BY 1
