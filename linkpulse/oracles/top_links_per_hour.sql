-- uses decoding
SELECT hour_start, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY clicks DESC, short_id) AS INTEGER) AS rank,
       short_id, clicks
FROM (SELECT to_timestamp((epoch_us(event_ts) // 3600000000) * 3600) AS hour_start, short_id, count(*) AS clicks FROM accepted GROUP BY 1, 2)
QUALIFY rank <= 10
