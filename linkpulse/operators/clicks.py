"""Enrichment: turn accepted messages into click-log rows.

Each accepted message becomes one click: the payload fields copied exactly,
the click time, a click id derived from the broker position and the country
tag.  The country is a constant tag (``IN`` by default); no address lookup
is done.  ``x_forwarded_for`` is dropped unless asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.ids import DEFAULT_TOPIC, click_id_from_position
from linkpulse.operators.messages import POSITION, accepted_messages

DEFAULT_COUNTRY = "IN"

CLICK_LOG_COLUMNS = [
    "topic_partition", "topic_offset", "short_id", "timestamp", "id", "short_created_by",
    "long_url", "country", "ip_address", "user_agent", "referer", "request_host",
]


def enrich(accepted: DataFrame, country: Column | None = None,
           click_time: Column | None = None, keep_forwarded_for: bool = False,
           topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Project accepted messages to enriched clicks in click-log column order.

    ``click_time`` defaults to the message's ``event_ts`` (replayable); pass
    ``F.date_trunc("millisecond", F.current_timestamp())`` to stamp the
    processing time instead.  ``country`` defaults to the constant tag.
    """
    country = country if country is not None else F.lit(DEFAULT_COUNTRY)
    click_time = click_time if click_time is not None else F.col("event_ts")
    cols = [
        F.col("topic_partition"), F.col("topic_offset"), F.col("short_id"),
        click_time.alias("timestamp"),
        click_id_from_position(F.col("topic_partition"), F.col("topic_offset"), topic).alias("id"),
        F.col("short_created_by"), F.col("long_url"), country.alias("country"),
        F.col("ip_address"), F.col("user_agent"), F.col("referer"), F.col("request_host"),
    ]
    if keep_forwarded_for:
        cols.append(F.col("x_forwarded_for"))
    return accepted.select(*cols)


def click_log(messages: DataFrame, keep_forwarded_for: bool = False) -> DataFrame:
    """Click-log rows for every accepted message, one per distinct position."""
    wanted = ["event_ts", "short_id", "short_created_by", "long_url", "ip_address",
              "user_agent", "referer", "request_host"]
    if keep_forwarded_for:
        wanted.append("x_forwarded_for")
    return enrich(accepted_messages(messages, wanted), keep_forwarded_for=keep_forwarded_for)


def click_ids(messages: DataFrame) -> DataFrame:
    """The replay-stable click id of every accepted position."""
    accepted = accepted_messages(messages, [])
    return accepted.select(
        *POSITION, click_id_from_position(F.col("topic_partition"), F.col("topic_offset")).alias("id"))


def clicks(messages: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted clicks reduced to ``columns`` (click time is ``event_ts``), one per position."""
    return accepted_messages(messages, columns)
