-- Decoding of click messages in DuckDB SQL: one row per distinct position with its
-- rejection reason (null when accepted) and the eight decoded fields.  Provides
-- two CTEs, `decoded` (all distinct positions) and `accepted` (reason is null).
-- Text after the closing brace of the object is ignored; a repeated name takes its
-- last value (json_each keeps repeats in document order).
decoded AS (
  WITH msgs AS (
    SELECT DISTINCT topic_partition, topic_offset, event_ts, msg_key, value FROM click_messages
  ), docs AS (
    SELECT *,
      CASE WHEN value IS NULL THEN NULL
           WHEN json_valid(value) THEN value
           WHEN json_valid(regexp_extract(value, '^(\s*\{.*\})[^}]*$', 1, 's'))
             THEN regexp_extract(value, '^(\s*\{.*\})[^}]*$', 1, 's')
      END AS doc
    FROM msgs
  ), objects AS (
    SELECT * FROM docs WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'
  ), entries AS (
    SELECT o.topic_partition, o.topic_offset, e.key AS k, e.value AS v, e.type AS t, e.id AS i
    FROM objects o, json_each(o.doc) e
  ), fields AS (
    SELECT topic_partition, topic_offset,
      bool_or(k NOT IN ('short_id', 'short_created_by', 'long_url', 'ip_address', 'user_agent',
                        'referer', 'x_forwarded_for', 'request_host')) AS unknown,
      bool_or(t = 'DOUBLE' AND CAST(v AS VARCHAR) IN ('NaN', '-NaN', 'Infinity', '-Infinity')) AS non_numeric,
      arg_max(v, i) FILTER (WHERE k = 'short_id') AS sid_v, arg_max(t, i) FILTER (WHERE k = 'short_id') AS sid_t,
      arg_max(v, i) FILTER (WHERE k = 'short_created_by') AS cb_v, arg_max(t, i) FILTER (WHERE k = 'short_created_by') AS cb_t,
      arg_max(v, i) FILTER (WHERE k = 'long_url') AS lu_v, arg_max(t, i) FILTER (WHERE k = 'long_url') AS lu_t,
      arg_max(v, i) FILTER (WHERE k = 'ip_address') AS ip_v, arg_max(t, i) FILTER (WHERE k = 'ip_address') AS ip_t,
      arg_max(v, i) FILTER (WHERE k = 'user_agent') AS ua_v, arg_max(t, i) FILTER (WHERE k = 'user_agent') AS ua_t,
      arg_max(v, i) FILTER (WHERE k = 'referer') AS rf_v, arg_max(t, i) FILTER (WHERE k = 'referer') AS rf_t,
      arg_max(v, i) FILTER (WHERE k = 'x_forwarded_for') AS xf_v, arg_max(t, i) FILTER (WHERE k = 'x_forwarded_for') AS xf_t,
      arg_max(v, i) FILTER (WHERE k = 'request_host') AS rh_v, arg_max(t, i) FILTER (WHERE k = 'request_host') AS rh_t
    FROM entries GROUP BY topic_partition, topic_offset
  ), texts AS (
    SELECT m.topic_partition, m.topic_offset, m.event_ts, m.msg_key, m.value, m.doc,
      f.unknown, f.non_numeric, f.sid_t, f.cb_t,
      CASE WHEN f.sid_t = 'VARCHAR' THEN f.sid_v->>'$' WHEN f.sid_t <> 'NULL' THEN CAST(f.sid_v AS VARCHAR) END AS short_id,
      CASE WHEN f.cb_t = 'VARCHAR' THEN f.cb_v->>'$'
           WHEN f.cb_t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(f.cb_v AS VARCHAR) END AS cb_text,
      CASE WHEN f.lu_t = 'VARCHAR' THEN f.lu_v->>'$' WHEN f.lu_t <> 'NULL' THEN CAST(f.lu_v AS VARCHAR) END AS long_url,
      CASE WHEN f.ip_t = 'VARCHAR' THEN f.ip_v->>'$' WHEN f.ip_t <> 'NULL' THEN CAST(f.ip_v AS VARCHAR) END AS ip_address,
      CASE WHEN f.ua_t = 'VARCHAR' THEN f.ua_v->>'$' WHEN f.ua_t <> 'NULL' THEN CAST(f.ua_v AS VARCHAR) END AS user_agent,
      CASE WHEN f.rf_t = 'VARCHAR' THEN f.rf_v->>'$' WHEN f.rf_t <> 'NULL' THEN CAST(f.rf_v AS VARCHAR) END AS referer,
      CASE WHEN f.xf_t = 'VARCHAR' THEN f.xf_v->>'$' WHEN f.xf_t <> 'NULL' THEN CAST(f.xf_v AS VARCHAR) END AS x_forwarded_for,
      CASE WHEN f.rh_t = 'VARCHAR' THEN f.rh_v->>'$' WHEN f.rh_t <> 'NULL' THEN CAST(f.rh_v AS VARCHAR) END AS request_host
    FROM docs m LEFT JOIN fields f USING (topic_partition, topic_offset)
  ), creators AS (
    SELECT *,
      CASE WHEN cb_t IS NULL OR cb_t = 'NULL' OR cb_text = '' THEN 'none'
           WHEN cb_text IS NULL THEN 'bad'
           WHEN regexp_full_match(cb_text, '[-+]?[0-9]+(\.[0-9]*)?') THEN 'plain'
           WHEN regexp_full_match(cb_text, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?') THEN 'other'
           ELSE 'bad' END AS cb_kind
    FROM texts
  ), numbers AS (
    SELECT *,
      CASE cb_kind WHEN 'plain' THEN TRY_CAST(regexp_extract(cb_text, '^[-+]?[0-9]+') AS HUGEINT)
                   WHEN 'other' THEN TRY_CAST(trunc(TRY_CAST(cb_text AS DOUBLE)) AS HUGEINT) END AS cb_num
    FROM creators
  )
  SELECT topic_partition, topic_offset, event_ts, msg_key, value,
    CASE WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' OR non_numeric THEN 'malformed'
         WHEN unknown THEN 'unknown_field'
         WHEN sid_t IS NULL OR sid_t = 'NULL' THEN 'null_key'
         WHEN cb_kind = 'bad' OR (cb_kind <> 'none' AND (cb_num IS NULL
              OR cb_num NOT BETWEEN -2147483648 AND 2147483647)) THEN 'bad_type'
    END AS reason,
    short_id,
    CASE WHEN cb_num BETWEEN -2147483648 AND 2147483647 THEN CAST(cb_num AS INTEGER) END AS short_created_by,
    long_url, ip_address, user_agent, referer, x_forwarded_for, request_host
  FROM numbers
),
accepted AS (
  SELECT * FROM decoded WHERE reason IS NULL
)
