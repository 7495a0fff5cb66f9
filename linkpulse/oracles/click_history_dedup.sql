SELECT DISTINCT short_id, "timestamp", id, short_created_by, long_url, country, ip_address,
       user_agent, referer, request_host
FROM click_history
