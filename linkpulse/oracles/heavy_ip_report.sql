-- uses decoding
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, ip_address) AS INTEGER) AS rank, ip_address, clicks, links
FROM (SELECT ip_address, count(*) AS clicks, count(DISTINCT short_id) AS links FROM accepted
      WHERE ip_address IS NOT NULL GROUP BY 1)
QUALIFY rank <= 50
