-- uses decoding
SELECT short_id, count(*) AS clicks, count(*) FILTER (WHERE referer IS NULL) AS null_referers,
       count(*) FILTER (WHERE referer = '') AS empty_referers,
       count(*) FILTER (WHERE referer IS NULL) / count(*) AS null_share
FROM accepted GROUP BY 1
