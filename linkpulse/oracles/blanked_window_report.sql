-- uses decoding
SELECT short_id, count(*) AS windows, count(*) FILTER (WHERE blanked) AS blanked_windows,
       CAST(coalesce(sum(with_referer) FILTER (WHERE blanked), 0) AS BIGINT) AS lost_referer_clicks
FROM (SELECT short_id, to_timestamp((epoch_us(event_ts) // 10000000) * 10) AS w, bool_or(referer IS NULL) AS blanked, count(referer) AS with_referer
      FROM accepted GROUP BY 1, 2)
GROUP BY 1
