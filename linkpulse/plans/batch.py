"""Whole batch jobs: backfill, ingestion, fan-out, totals takeover, staging and daily merges.

Each job reads its inputs, writes its tables below an output folder and
returns what it wrote, read back from storage.  Reading the written click log
back (instead of recomputing it) is how one set of enriched rows feeds every
later step, and it cuts the lineage at a durable table.  Every write replaces
only the folder it owns, so rerunning a job, or one day of a daily job,
leaves the same tables.
"""

from __future__ import annotations

import datetime as _dt
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from linkpulse.functions.time import utc_day
from linkpulse.functions.ids import click_id_from_position
from linkpulse.operators.clicks import CLICK_LOG_COLUMNS, DEFAULT_COUNTRY, enrich
from linkpulse.operators.messages import POSITION, accepted_rows, decode_messages, distinct_positions
from linkpulse.operators.totals import invalid_totals_rows, load_totals, totals_from_cells, totals_to_json
from linkpulse.operators.windows import cells_from_clicks, window_cells, window_histograms
from linkpulse.schemas import MESSAGE_FIELDS, TOTALS_SCHEMA
from linkpulse.sinks.tables import read_table, replace_upsert, version_path, write_click_log, write_table

QUARANTINE_COLUMNS = ["topic_partition", "topic_offset", "event_ts", "value", "reason"]
TOTALS_COLUMNS = ["short_id", "count", "countries", "referers"]


def rejection_error() -> Column:
    """Stops the job with the position and reason of the row's message."""
    return F.raise_error(F.concat(
        F.lit("rejected click message at "), F.col("topic_partition").cast("string"), F.lit(":"),
        F.col("topic_offset").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")")))


def strict_accepted(messages: DataFrame) -> DataFrame:
    """Accepted messages under the fail-fast policy: the first rejected message stops the job.

    Evaluating the result raises an error naming the position and reason of
    a rejected message, so no output is written from a stream with bad input.
    """
    decoded = decode_messages(messages)
    checked = decoded.withColumn(
        "short_id", F.when(F.col("reason").isNotNull(), rejection_error().cast("string")).otherwise(F.col("short_id")))
    return distinct_positions(checked.select(*POSITION, "event_ts", *MESSAGE_FIELDS))


def quarantine_rows(messages: DataFrame) -> DataFrame:
    """Rejected messages, one per distinct position, with the raw value and reason."""
    decoded = decode_messages(messages).where(F.col("reason").isNotNull())
    return distinct_positions(decoded.select(*QUARANTINE_COLUMNS))


def enriched_clicks(messages: DataFrame, keep_forwarded_for: bool = False) -> DataFrame:
    """Click-log rows of the accepted messages, one per distinct position."""
    wanted = ["event_ts", "short_id", "short_created_by", "long_url", "ip_address",
              "user_agent", "referer", "request_host"]
    if keep_forwarded_for:
        wanted.append("x_forwarded_for")
    return enrich(distinct_positions(accepted_rows(messages, wanted)), keep_forwarded_for=keep_forwarded_for)


def classified_rows(messages: DataFrame, keep_forwarded_for: bool = False, click_time: Column | None = None) -> DataFrame:
    """Every stored row decoded once, as a click-log row or a quarantine row.

    ``kind`` is ``click`` for accepted messages (click-log columns filled) or
    ``rejected`` (``value`` and ``reason`` filled).  Raw payloads are kept
    only for rejected messages.  ``click_time`` takes the place of ``event_ts`` as the time of a click.
    The click id is worked out before the condition: inside it, Spark computes the id's digest anew for each part of the text.
    """
    decoded = decode_messages(messages).withColumn("id", click_id_from_position(F.col("topic_partition"), F.col("topic_offset")))
    ok = F.col("reason").isNull()
    return decoded.select(
        *POSITION,
        *[F.when(ok, expr).alias(name) for name, expr in click_log_columns(keep_forwarded_for, click_time)],
        "event_ts",
        F.when(~ok, F.col("value")).alias("value"),
        "reason",
        F.when(ok, F.lit("click")).otherwise(F.lit("rejected")).alias("kind"),
    )


def ingested_rows(messages: DataFrame, keep_forwarded_for: bool = False) -> DataFrame:
    """``classified_rows`` with one row per distinct position: one parse and one shuffle serve both tables."""
    return distinct_positions(classified_rows(messages, keep_forwarded_for))


def click_log_columns(keep_forwarded_for: bool = False, click_time: Column | None = None):
    """(name, expression) pairs of the click-log columns after the position, over decoded rows with their click ``id``."""
    pairs = [
        ("short_id", F.col("short_id")),
        ("timestamp", F.col("event_ts") if click_time is None else click_time),
        ("id", F.col("id")),
        ("short_created_by", F.col("short_created_by")),
        ("long_url", F.col("long_url")),
        ("country", F.lit(DEFAULT_COUNTRY)),
        ("ip_address", F.col("ip_address")),
        ("user_agent", F.col("user_agent")),
        ("referer", F.col("referer")),
        ("request_host", F.col("request_host")),
    ]
    if keep_forwarded_for:
        pairs.append(("x_forwarded_for", F.col("x_forwarded_for")))
    return pairs


def ingest_clicks(spark: SparkSession, messages: DataFrame, out_root: str,
                  keep_forwarded_for: bool = False) -> dict[str, str]:
    """Write accepted clicks and rejected messages in one pass; return the table path.

    The table is partitioned by ``kind`` and UTC ``day``: the click log is
    ``kind=click``, the quarantine ``kind=rejected``, and readers of one
    day or one kind read only those folders.
    """
    path = f"{out_root}/messages"
    rows = ingested_rows(messages, keep_forwarded_for).withColumn("day", utc_day(F.col("event_ts")))
    # Rows of a day meet in few tasks, so a day is few files; the planner splits days that are large.
    write_table(rows.hint("rebalance", F.col("kind"), F.col("day")), path, ["kind", "day"])
    return {"click_log": path, "quarantine": path}


def read_click_log(spark: SparkSession, path: str, keep_forwarded_for: bool = False) -> DataFrame:
    """The click log in its column order, from an ingested table."""
    cols = CLICK_LOG_COLUMNS + (["x_forwarded_for"] if keep_forwarded_for else [])
    return spark.read.parquet(path).where(F.col("kind") == "click").select(*cols)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected messages with their reason, from an ingested table."""
    return spark.read.parquet(path).where(F.col("kind") == "rejected").select(*QUARANTINE_COLUMNS)


def totals_from_click_log(click_log: DataFrame, merge: str = "overwrite", null_key: str | None = None,
                          previous: DataFrame | None = None) -> DataFrame:
    """Per-link totals from click-log rows (click time ``timestamp``)."""
    cells = cells_from_clicks(click_log.select("short_id", "timestamp", "country", "referer"),
                              time_col="timestamp")
    return totals_from_cells(cells, merge=merge, null_key=null_key, previous=previous)


def run_backfill(spark: SparkSession, messages: DataFrame, out_root: str,
                 merge: str = "overwrite", null_key: str | None = None) -> DataFrame:
    """Rebuild the click log, the quarantine and the per-link totals from archived messages.

    Returns the totals table as written.  A rerun writes identical tables:
    click ids come from broker positions and every write replaces its folder.
    """
    paths = ingest_clicks(spark, messages, out_root)
    log = read_click_log(spark, paths["click_log"])
    totals_path = f"{out_root}/totals"
    write_table(totals_from_click_log(log, merge, null_key), totals_path)
    return read_table(spark, totals_path, TOTALS_COLUMNS)


def backfill_days(click_log: DataFrame, first_day: _dt.date, last_day: _dt.date) -> DataFrame:
    """Totals of a range of days from a click log partitioned by ``day``; only those partitions are read."""
    return totals_from_click_log(click_log.where(F.col("day").between(F.lit(first_day), F.lit(last_day))))


def run_weekly_backfills(spark: SparkSession, clicks: DataFrame, out_root: str) -> DataFrame:
    """Lay out clicks as a log by day, then rebuild the totals of each week (Monday to Sunday) that has clicks.

    Returns one row per week and link.  Repeated clicks count once.
    """
    path = f"{out_root}/click_log"
    write_click_log(clicks.distinct(), path)
    log = spark.read.schema(StructType([*clicks.schema, StructField("day", DateType())])).parquet(path)
    weeks = [r[0] for r in log.select(F.trunc("day", "week")).distinct().collect()]
    for monday in weeks:
        totals = backfill_days(log, monday, monday + _dt.timedelta(days=6))
        write_table(totals, f"{out_root}/weeks/first_day={monday}")
    if not weeks:
        return spark.createDataFrame([], StructType([StructField("first_day", DateType()), *TOTALS_SCHEMA]))
    return read_table(spark, f"{out_root}/weeks", ["first_day", *TOTALS_COLUMNS])


def run_fan_out(spark: SparkSession, messages: DataFrame, out_root: str) -> DataFrame:
    """Enrich once, write the click log, then build the window aggregates from the written rows.

    Returns, per link, the rows in the written click log and the sum of its
    window counts in the written window aggregates; the two always agree.
    """
    paths = ingest_clicks(spark, messages, out_root)
    log = read_click_log(spark, paths["click_log"])
    cells = cells_from_clicks(log.select("short_id", "timestamp", "country", "referer"),
                              time_col="timestamp")
    windows_path = f"{out_root}/window_aggregates"
    write_table(window_histograms(cells), windows_path)
    log_rows = read_click_log(spark, paths["click_log"]).groupBy("short_id").agg(
        F.count(F.lit(1)).alias("log_rows"))
    window_clicks = read_table(spark, windows_path, ["short_id", "count"]).groupBy("short_id").agg(
        F.sum("count").alias("window_clicks"))
    joined = log_rows.join(window_clicks, "short_id", "full_outer")
    return joined.select("short_id",
                         F.coalesce("log_rows", F.lit(0).cast("long")).alias("log_rows"),
                         F.coalesce("window_clicks", F.lit(0).cast("long")).alias("window_clicks"))


def take_over_totals(totals_text: DataFrame, out_root: str) -> DataFrame:
    """Typed totals of an existing table; its unreadable rows are written to ``invalid_totals`` below ``out_root``."""
    path = f"{out_root}/invalid_totals"
    write_table(invalid_totals_rows(totals_text), path)
    invalid = read_table(totals_text.sparkSession, path).count()
    if invalid:
        warnings.warn(f"{invalid} rows of the totals table could not be read and were not loaded; see {path}", stacklevel=2)
    return load_totals(totals_text)


def run_takeover_merge(spark: SparkSession, messages: DataFrame, totals_text: DataFrame,
                       out_root: str) -> DataFrame:
    """Merge a batch of messages into an existing totals table (count adds, keys overwrite).

    The stored JSON maps are parsed once; rows whose text is not a JSON object
    of integers are set apart in ``invalid_totals``.  Writes
    the merged totals and returns them.
    """
    merged = totals_from_cells(window_cells(messages), previous=take_over_totals(totals_text, out_root))
    path = f"{out_root}/totals"
    write_table(merged, path)
    return read_table(spark, path, TOTALS_COLUMNS)


def staging_rows(messages: DataFrame, totals: DataFrame) -> DataFrame:
    """Absolute merged totals, as JSON text, for every link with a click in ``messages``."""
    touched = accepted_rows(messages, ["short_id"]).select("short_id").distinct()
    return totals_to_json(totals_from_cells(window_cells(messages), previous=totals.join(touched, "short_id", "left_semi")))


def run_staged_upsert(spark: SparkSession, messages: DataFrame, totals_text: DataFrame,
                      out_root: str, replays: int = 2) -> DataFrame:
    """Write staging rows, then upsert them by replacement into a copy of the totals table.

    The upsert is applied ``replays`` times, each on the previous result, to
    exercise replay safety; every application yields the same table.
    Returns the staging rows as written.
    """
    staging_path = f"{out_root}/staging"
    write_table(staging_rows(messages, take_over_totals(totals_text, out_root)), staging_path)
    staged = read_table(spark, staging_path, TOTALS_COLUMNS)
    target_root = f"{out_root}/target"
    write_table(totals_text, version_path(target_root, 0))
    for version in range(1, replays + 1):
        current = read_table(spark, version_path(target_root, version - 1), TOTALS_COLUMNS)
        write_table(replace_upsert(staged, current), version_path(target_root, version))
    return staged


def message_days(messages: DataFrame) -> list:
    """The UTC days that hold messages, in order (one small row per day)."""
    days = messages.select(utc_day(F.col("event_ts")).alias("day")).distinct().orderBy("day")
    return [row.day for row in days.collect()]


def day_start(day, plus_days: int = 0):
    """Timestamp literal of UTC midnight starting ``day`` (+ ``plus_days``)."""
    midnight = _dt.datetime.combine(day + _dt.timedelta(days=plus_days), _dt.time(), _dt.timezone.utc)
    return F.lit(midnight)


def merge_day(spark: SparkSession, messages: DataFrame, totals_root: str, day, previous_version) -> str:
    """Merge one UTC day of messages into the totals written by the previous run.

    Reads version ``previous_version`` and writes version ``day``; running it
    again rewrites the same folder with the same rows.
    """
    # A plain range on event_ts, so the filter reaches the Parquet scan.
    day_messages = messages.where((F.col("event_ts") >= day_start(day))
                                  & (F.col("event_ts") < day_start(day, 1)))
    previous = read_table(spark, version_path(totals_root, previous_version), TOTALS_COLUMNS)
    merged = totals_from_cells(window_cells(day_messages), previous=previous)
    out = version_path(totals_root, day)
    write_table(merged, out)
    return out


def run_daily_merges(spark: SparkSession, messages: DataFrame, totals_text: DataFrame,
                     out_root: str, rerun_days: int = 0) -> DataFrame:
    """Run one merge per UTC day, in day order, starting from the existing totals table.

    ``rerun_days`` reruns that many already merged days at the end (their
    previous version is unchanged, so they rewrite identical folders).
    Returns the totals after the last day.
    """
    totals_root = f"{out_root}/totals"
    write_table(take_over_totals(totals_text, out_root), version_path(totals_root, "base"))
    days = message_days(messages)
    previous = "base"
    history = []
    for day in days:
        merge_day(spark, messages, totals_root, day, previous)
        history.append((day, previous))
        previous = day
    for day, before in history[-rerun_days:] if rerun_days else []:
        merge_day(spark, messages, totals_root, day, before)
    return read_table(spark, version_path(totals_root, previous), TOTALS_COLUMNS)
