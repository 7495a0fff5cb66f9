-- uses decoding
SELECT short_id, to_timestamp((epoch_us(event_ts) // 3600000000) * 3600) AS hour_start, count(*) AS clicks FROM accepted GROUP BY 1, 2
