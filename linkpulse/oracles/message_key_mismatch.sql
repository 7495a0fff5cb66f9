-- uses decoding
SELECT topic_partition, topic_offset, msg_key, short_id FROM accepted
WHERE msg_key IS NOT NULL AND msg_key <> short_id
