-- uses decoding
SELECT topic_partition, topic_offset, event_ts, value, reason
FROM decoded WHERE reason IS NOT NULL
