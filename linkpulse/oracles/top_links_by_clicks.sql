-- uses decoding
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, short_id) AS INTEGER) AS rank, short_id, clicks
FROM (SELECT short_id, count(*) AS clicks FROM accepted GROUP BY 1)
QUALIFY rank <= 100
