SELECT topic_partition, topic_offset, event_ts, msg_key, value FROM click_messages
