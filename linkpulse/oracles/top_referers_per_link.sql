-- uses decoding
SELECT short_id, CAST(row_number() OVER (PARTITION BY short_id ORDER BY clicks DESC, referer) AS INTEGER) AS rank,
       referer, clicks
FROM (SELECT short_id, referer, count(*) AS clicks FROM accepted WHERE referer IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 5
