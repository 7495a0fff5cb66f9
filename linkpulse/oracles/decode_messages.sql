-- uses decoding
SELECT topic_partition, topic_offset, event_ts, short_id, short_created_by, long_url,
       ip_address, user_agent, referer, x_forwarded_for, request_host
FROM accepted
