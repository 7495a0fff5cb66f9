-- uses decoding
SELECT short_id, CAST(timezone('UTC', event_ts) AS DATE) AS "day", count(*) AS clicks, count(DISTINCT ip_address) AS visitors
FROM accepted GROUP BY 1, 2
