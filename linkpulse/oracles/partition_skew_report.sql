-- uses decoding
SELECT m.topic_partition, CAST(sum(m.rows) AS BIGINT) AS stored_rows, count(*) AS messages,
       count(*) FILTER (WHERE d.reason IS NULL) AS accepted,
       min(m.topic_offset) AS min_offset, max(m.topic_offset) AS max_offset
FROM (SELECT topic_partition, topic_offset, count(*) AS rows FROM click_messages GROUP BY 1, 2) m
JOIN decoded d USING (topic_partition, topic_offset)
GROUP BY 1
