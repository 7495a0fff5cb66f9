-- uses decoding
WITH daily AS (
  SELECT short_id, CAST(timezone('UTC', event_ts) AS DATE) AS "day", count(*) AS clicks FROM accepted GROUP BY 1, 2
), days AS (
  SELECT CAST(unnest(generate_series(min("day"), max("day"), INTERVAL 1 DAY)) AS DATE) AS "day" FROM daily
), grid AS (
  SELECT l.short_id, d."day" FROM (SELECT DISTINCT short_id FROM daily) l, days d
), filled AS (
  SELECT g.short_id, g."day", coalesce(d.clicks, 0) AS clicks
  FROM grid g LEFT JOIN daily d USING (short_id, "day")
)
SELECT short_id, "day", CAST(clicks AS BIGINT) AS clicks,
       CAST(lag(clicks) OVER (PARTITION BY short_id ORDER BY "day") AS BIGINT) AS prev_clicks,
       CAST(clicks - lag(clicks) OVER (PARTITION BY short_id ORDER BY "day") AS BIGINT) AS change
FROM filled
