WITH h AS (SELECT short_id, count(DISTINCT id) AS n FROM click_history GROUP BY 1)
SELECT coalesce(s.short_id, h.short_id) AS short_id, s."count" AS snapshot_count, coalesce(h.n, 0) AS history_clicks,
       s."count" - coalesce(h.n, 0) AS gap
FROM totals_snapshot s FULL OUTER JOIN h ON s.short_id = h.short_id
