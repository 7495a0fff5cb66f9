-- uses decoding
WITH clicks AS (
    SELECT event_ts AS t, ip_address FROM accepted
    UNION ALL SELECT "timestamp", ip_address FROM (SELECT DISTINCT * FROM click_history)
), weeks AS (
    SELECT ip_address, date_trunc('week', t)::DATE AS week,
           min(date_trunc('week', t)::DATE) OVER (PARTITION BY ip_address) AS first_week
    FROM clicks WHERE ip_address IS NOT NULL
)
SELECT first_week, week, count(DISTINCT ip_address) AS visitors, count(*) AS clicks,
       count(DISTINCT ip_address) / any_value(n) AS share
FROM weeks JOIN (SELECT first_week, count(DISTINCT ip_address) AS n FROM weeks GROUP BY first_week) firsts USING (first_week)
GROUP BY first_week, week
