-- uses decoding
SELECT CAST(3 - (CASE WHEN grouping(short_id) = 0 THEN 1 ELSE 0 END) - (CASE WHEN grouping(short_created_by) = 0 THEN 1 ELSE 0 END)
            - (CASE WHEN grouping("day") = 0 THEN 1 ELSE 0 END) AS INTEGER) AS level,
       short_created_by, short_id, "day", count(*) AS clicks
FROM (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS "day", short_created_by, short_id FROM accepted)
GROUP BY ROLLUP ("day", short_created_by, short_id)
