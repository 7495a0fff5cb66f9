-- uses decoding
SELECT short_id, to_timestamp((epoch_us(event_ts) // 10000000) * 10) AS window_start, count(*) AS "count"
FROM accepted GROUP BY 1, 2
