-- uses decoding
SELECT "count", count(*) AS windows, CAST("count" * count(*) AS BIGINT) AS clicks
FROM (SELECT short_id, to_timestamp((epoch_us(event_ts) // 10000000) * 10) AS w, count(*) AS "count" FROM accepted GROUP BY 1, 2)
GROUP BY 1
