-- uses decoding
WITH positions AS (
    SELECT topic_partition, topic_offset, min(event_ts) AS event_ts,
           row_number() OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS place
    FROM click_messages GROUP BY 1, 2
), missed AS (
    SELECT p.*, place - row_number() OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS gap
    FROM positions p ANTI JOIN message_ingest i USING (topic_partition, topic_offset)
)
SELECT m.topic_partition, min(m.topic_offset) AS first_offset, max(m.topic_offset) AS last_offset,
       count(*) AS messages, count(a.topic_offset) AS clicks, count(DISTINCT a.short_id) AS links,
       min(m.event_ts) AS first_event, max(m.event_ts) AS last_event
FROM missed m LEFT JOIN accepted a USING (topic_partition, topic_offset)
GROUP BY m.topic_partition, m.gap
