-- uses decoding
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, user_agent) AS INTEGER) AS rank, user_agent, clicks
FROM (SELECT user_agent, count(*) AS clicks FROM accepted WHERE user_agent IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20
