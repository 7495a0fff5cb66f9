SELECT topic_partition, topic_offset, count(*) AS copies
FROM click_messages GROUP BY 1, 2 HAVING count(*) > 1
