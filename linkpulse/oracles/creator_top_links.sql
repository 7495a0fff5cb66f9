-- uses decoding
SELECT short_created_by,
       CAST(row_number() OVER (PARTITION BY short_created_by ORDER BY clicks DESC, short_id) AS INTEGER) AS rank,
       short_id, clicks
FROM (SELECT short_created_by, short_id, count(*) AS clicks FROM accepted
      WHERE short_created_by IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 3
