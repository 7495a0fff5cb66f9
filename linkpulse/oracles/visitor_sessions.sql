-- uses decoding
WITH steps AS (
    SELECT ip_address, event_ts, short_id,
           coalesce(event_ts - lag(event_ts) OVER v > INTERVAL 30 MINUTE, true) AS starts
    FROM accepted WHERE ip_address IS NOT NULL
    WINDOW v AS (PARTITION BY ip_address ORDER BY event_ts)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY ip_address ORDER BY event_ts) AS visit FROM steps
)
SELECT ip_address, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS clicks,
       count(DISTINCT short_id) AS links
FROM numbered GROUP BY ip_address, visit
