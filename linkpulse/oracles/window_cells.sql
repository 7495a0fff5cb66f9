-- uses decoding
WITH pairs AS (
  SELECT short_id, to_timestamp((epoch_us(event_ts) // 10000000) * 10) AS window_start, 'country' AS dim, 'IN' AS "key" FROM accepted
  UNION ALL
  SELECT short_id, to_timestamp((epoch_us(event_ts) // 10000000) * 10), 'referer', referer FROM accepted
)
SELECT short_id, window_start, dim, "key", count(*) AS n FROM pairs GROUP BY ALL
