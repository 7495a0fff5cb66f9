"""Fixed schemas of every table the jobs read or write.

Nothing is inferred: sources are read with these declared types so a file with
an unexpected layout fails loudly instead of changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight names a click message may carry, in message order.  Any other
# name makes the message invalid (names compare case-sensitively).
MESSAGE_FIELDS = (
    "short_id",
    "short_created_by",
    "long_url",
    "ip_address",
    "user_agent",
    "referer",
    "x_forwarded_for",
    "request_host",
)

# Raw click stream as archived from the message broker: one row per stored
# message, keyed by its broker position (topic_partition, topic_offset).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# A decoded message: the eight payload fields with their final types.
EVENT_SCHEMA = T.StructType([
    T.StructField("short_id", T.StringType()),
    T.StructField("short_created_by", T.IntegerType()),
    T.StructField("long_url", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("referer", T.StringType()),
    T.StructField("x_forwarded_for", T.StringType()),
    T.StructField("request_host", T.StringType()),
])

# Column order of an enriched click as the click log stores it.
CLICK_COLUMNS = (
    "short_id",
    "timestamp",
    "id",
    "short_created_by",
    "long_url",
    "country",
    "ip_address",
    "user_agent",
    "referer",
    "request_host",
)

# Stored click log (one row per enriched click).
CLICK_HISTORY_SCHEMA = T.StructType([
    T.StructField("short_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("short_created_by", T.IntegerType()),
    T.StructField("long_url", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("referer", T.StringType()),
    T.StructField("request_host", T.StringType()),
])

# Per-link running totals as a relational store keeps them: maps as JSON text.
TOTALS_TEXT_SCHEMA = T.StructType([
    T.StructField("short_id", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("countries", T.StringType()),
    T.StructField("referers", T.StringType()),
])

COUNT_MAP = T.MapType(T.StringType(), T.LongType())

# Per-link running totals with typed maps.
TOTALS_SCHEMA = T.StructType([
    T.StructField("short_id", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("countries", COUNT_MAP),
    T.StructField("referers", COUNT_MAP),
])

# Counted cells: clicks per (link, window, dimension, key); null keys kept.
CELL_SCHEMA = T.StructType([
    T.StructField("short_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("dim", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("n", T.LongType()),
])

# Shared stand-in table: generic events, used to build synthetic clicks.
EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])
