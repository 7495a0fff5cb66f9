-- uses decoding
WITH h AS (SELECT short_id, count(DISTINCT id) AS n FROM click_history GROUP BY 1),
w AS (SELECT short_id, count(*) AS n FROM accepted GROUP BY 1)
SELECT coalesce(h.short_id, w.short_id) AS short_id, coalesce(h.n, 0) AS history_clicks, coalesce(w.n, 0) AS week_clicks
FROM h FULL OUTER JOIN w ON h.short_id = w.short_id
