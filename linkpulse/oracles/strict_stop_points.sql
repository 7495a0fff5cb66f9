-- uses decoding
WITH stop AS (
    SELECT topic_partition, min(topic_offset) AS stop_offset, arg_min(reason, topic_offset) AS reason
    FROM decoded WHERE reason IS NOT NULL GROUP BY 1
)
SELECT s.topic_partition, s.stop_offset, s.reason,
       count(*) FILTER (WHERE a.topic_offset < s.stop_offset) AS accepted_before,
       count(*) FILTER (WHERE a.topic_offset > s.stop_offset) AS accepted_after
FROM stop s LEFT JOIN accepted a USING (topic_partition)
GROUP BY ALL
