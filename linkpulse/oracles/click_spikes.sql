-- uses decoding
WITH hours AS (
    SELECT short_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS clicks FROM accepted GROUP BY ALL
), compared AS (
    SELECT h.short_id, h.hour_start, h.clicks, coalesce(sum(p.clicks), 0) / 24.0 AS usual_clicks
    FROM hours h LEFT JOIN hours p
      ON p.short_id = h.short_id AND p.hour_start < h.hour_start AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT short_id, hour_start, clicks, usual_clicks::DOUBLE AS usual_clicks FROM compared
WHERE clicks >= 10 AND clicks >= 5 * usual_clicks AND hour_start >= (SELECT min(hour_start) FROM hours) + INTERVAL 24 HOUR
