-- uses decoding
SELECT short_id, min(event_ts) AS first_click, max(event_ts) AS last_click,
       count(DISTINCT CAST(timezone('UTC', event_ts) AS DATE)) AS active_days, count(*) AS clicks
FROM accepted GROUP BY 1
