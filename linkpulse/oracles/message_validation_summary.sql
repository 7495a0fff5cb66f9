-- uses decoding
SELECT coalesce(d.reason, 'accepted') AS outcome,
       count(DISTINCT (m.topic_partition, m.topic_offset)) AS messages,
       CAST(count(*) AS BIGINT) AS stored_rows
FROM click_messages m JOIN decoded d USING (topic_partition, topic_offset)
GROUP BY 1
