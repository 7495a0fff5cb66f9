-- uses decoding
WITH clicks AS (
    SELECT short_id, event_ts AS t, ip_address, user_agent FROM accepted
    UNION ALL SELECT short_id, "timestamp", ip_address, user_agent FROM (SELECT DISTINCT * FROM click_history)
), marked AS (
    SELECT *, coalesce(regexp_matches(lower(user_agent), 'bot|crawler|spider|preview|curl/|python-requests'), false) AS automatic FROM clicks
), judged AS (
    SELECT *, NOT automatic AND ip_address IS NOT NULL AND coalesce(
        t - lag(t) OVER (PARTITION BY short_id, ip_address, user_agent, automatic ORDER BY t) <= INTERVAL 2 SECOND, false) AS repeated FROM marked
)
SELECT short_id, t::DATE AS day, count(*) AS clicks, count(*) FILTER (NOT automatic AND NOT repeated) AS valid_clicks,
       count(*) FILTER (automatic) AS automatic_clicks, count(*) FILTER (repeated) AS repeat_clicks
FROM judged GROUP BY ALL
