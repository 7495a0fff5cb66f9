-- uses decoding
SELECT short_id, count(*) AS clicks, min(event_ts) AS first_click FROM accepted
WHERE short_id NOT IN (SELECT short_id FROM totals_snapshot) GROUP BY 1
