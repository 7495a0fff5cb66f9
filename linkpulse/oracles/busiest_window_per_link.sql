-- uses decoding
SELECT short_id, arg_min(window_start, (-"count", window_start)) AS window_start,
       max("count") AS peak_count, count(*) AS windows
FROM (SELECT short_id, to_timestamp((epoch_us(event_ts) // 10000000) * 10) AS window_start, count(*) AS "count" FROM accepted GROUP BY 1, 2)
GROUP BY 1
