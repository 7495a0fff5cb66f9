-- uses decoding
SELECT short_id, "day", clicks,
       CAST(sum(clicks) OVER (PARTITION BY short_id ORDER BY "day") AS BIGINT) AS cumulative_clicks
FROM (SELECT short_id, CAST(timezone('UTC', event_ts) AS DATE) AS "day", count(*) AS clicks FROM accepted GROUP BY 1, 2)
