-- uses decoding
SELECT short_id, "count" FROM totals_snapshot
WHERE short_id NOT IN (SELECT short_id FROM accepted)
