SELECT topic_partition, topic_offset, event_ts, behind_ms FROM (
  SELECT topic_partition, topic_offset, event_ts,
         epoch_ms(max(event_ts) OVER (PARTITION BY topic_partition ORDER BY topic_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_ms(event_ts) AS behind_ms
  FROM (SELECT DISTINCT topic_partition, topic_offset, event_ts FROM click_messages))
WHERE behind_ms > 5000
