-- uses decoding
SELECT short_id, count(*) AS clicks, min(gap) AS min_gap_ms, max(gap) AS max_gap_ms,
       (epoch_ms(max(event_ts)) - epoch_ms(min(event_ts))) / (count(*) - 1) AS mean_gap_ms
FROM (SELECT short_id, event_ts,
             epoch_ms(event_ts) - epoch_ms(lag(event_ts) OVER (PARTITION BY short_id ORDER BY event_ts)) AS gap
      FROM accepted)
GROUP BY 1 HAVING count(*) >= 2
