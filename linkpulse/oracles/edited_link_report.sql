-- uses decoding
SELECT short_id, count(DISTINCT long_url) AS urls, count(DISTINCT short_created_by) AS creators, count(*) AS clicks
FROM accepted GROUP BY 1
HAVING count(DISTINCT long_url) >= 2 OR count(DISTINCT short_created_by) >= 2
