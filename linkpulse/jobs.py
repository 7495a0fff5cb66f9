"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds ``click_messages.parquet``, ``click_history.parquet``,
``totals_snapshot.parquet`` and ``events.parquet`` (any Parquet file or
folder with those names).  Jobs that write tables put them in a fresh folder
below the shared ``spark.checkpoint.dir`` and return what they wrote, read
back from storage.  Every job reads whole tables; nothing is sampled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.json_maps import map_to_json
from linkpulse.operators import clicks as click_ops
from linkpulse.operators import quality, reports, sketches, totals, visitors, windows
from linkpulse.operators.messages import accepted_messages, at_ingest_time, validation_summary
from linkpulse.plans import batch, upkeep
from linkpulse.session import scratch_path
from linkpulse.sources import read_click_history, read_message_archive, read_totals_snapshot
from linkpulse.schemas import MESSAGE_FIELDS
from linkpulse.sinks.tables import read_table, write_table


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_archive(spark, table_path(tables_dir, "click_messages"))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_click_history(spark, table_path(tables_dir, "click_history"))


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_totals_snapshot(spark, table_path(tables_dir, "totals_snapshot"))


# ------------------------------------------------------------ sources, decoding

def read_message_files(spark, tables_dir):
    """The archived click stream exactly as stored: declared schema, nothing dropped."""
    return messages(spark, tables_dir)


def decode_messages(spark, tables_dir):
    """Accepted messages with their eight decoded fields, one row per distinct position."""
    accepted = accepted_messages(messages(spark, tables_dir), ["event_ts", *MESSAGE_FIELDS])
    return accepted.select("topic_partition", "topic_offset", "event_ts", *MESSAGE_FIELDS)


def message_quarantine(spark, tables_dir):
    """Write the rejected messages with their reason to a quarantine table and read it back."""
    path = scratch_path(spark, "quarantine")
    write_table(batch.quarantine_rows(messages(spark, tables_dir)), path)
    return read_table(spark, path, batch.QUARANTINE_COLUMNS)


def rejected_positions(spark, tables_dir):
    """Positions of the rejected messages (used to screen input for the strict policy)."""
    return batch.quarantine_rows(messages(spark, tables_dir)).select("topic_partition", "topic_offset")


def message_validation_summary(spark, tables_dir):
    """Distinct messages and stored rows per decode outcome."""
    return validation_summary(messages(spark, tables_dir))


def strict_decode(spark, tables_dir):
    """Accepted messages under the fail-fast policy (raises at the first rejected message)."""
    return batch.strict_accepted(messages(spark, tables_dir))


def strict_stop_points(spark, tables_dir):
    """Per topic partition, where the fail-fast decoder stops and the clicks before and after it."""
    return quality.strict_stop_points(messages(spark, tables_dir))


# --------------------------------------------------------------- click log

def click_log_ingest(spark, tables_dir):
    """Write the click log and quarantine from the archived messages; return the click log."""
    out = scratch_path(spark, "click-log")
    paths = batch.ingest_clicks(spark, messages(spark, tables_dir), out)
    return batch.read_click_log(spark, paths["click_log"])


def enrich_forwarded_for(spark, tables_dir):
    """Click-log rows that also keep the forwarded-for address chain."""
    return batch.enriched_clicks(messages(spark, tables_dir), keep_forwarded_for=True)


def click_ids_from_position(spark, tables_dir):
    """The replay-stable click id of every accepted position."""
    return click_ops.click_ids(messages(spark, tables_dir))


def click_fan_out(spark, tables_dir):
    """Enrich once; write the click log and the window aggregates from the same rows."""
    return batch.run_fan_out(spark, messages(spark, tables_dir), scratch_path(spark, "fan-out"))


def click_history_dedup(spark, tables_dir):
    """The stored click log with one row per click id."""
    return reports.click_history_dedup(history(spark, tables_dir))


# ----------------------------------------------------------------- windows

def window_counts(spark, tables_dir):
    return windows.window_counts(messages(spark, tables_dir))


def window_cells(spark, tables_dir):
    return windows.window_cells(messages(spark, tables_dir))


def country_histogram(spark, tables_dir):
    return windows.country_histogram(messages(spark, tables_dir))


def referer_histogram(spark, tables_dir):
    return windows.referer_histogram(messages(spark, tables_dir))


def window_aggregates_export(spark, tables_dir):
    return windows.window_aggregates_json(windows.window_aggregates(messages(spark, tables_dir)))


def busiest_window_per_link(spark, tables_dir):
    return reports.busiest_window_per_link(messages(spark, tables_dir))


def window_count_distribution(spark, tables_dir):
    return reports.window_count_distribution(messages(spark, tables_dir))


def blanked_window_report(spark, tables_dir):
    return reports.blanked_window_report(messages(spark, tables_dir))


# ------------------------------------------------------------------ totals

def click_backfill_job(spark, tables_dir):
    """Rebuild click log, quarantine and per-link totals from the archive in one batch."""
    return batch.run_backfill(spark, messages(spark, tables_dir), scratch_path(spark, "backfill"))


def link_totals_json(spark, tables_dir):
    """Per-link totals (count adds, latest window wins per key) with JSON text maps."""
    return totals.totals_to_json(totals.totals_from_cells(windows.window_cells(messages(spark, tables_dir))))


def link_totals_additive(spark, tables_dir):
    """Per-link lifetime totals: map entries add up; null referers count under '(none)'."""
    cells = windows.window_cells(messages(spark, tables_dir))
    return totals.totals_from_cells(cells, merge="add", null_key=windows.NULL_LABEL)


def link_totals_null_label(spark, tables_dir):
    """Overwrite-merged totals with null referers counted under '(none)' instead of blanking."""
    cells = windows.window_cells(messages(spark, tables_dir))
    return totals.totals_from_cells(cells, null_key=windows.NULL_LABEL)


def totals_from_click_history(spark, tables_dir):
    """Per-link totals recomputed from the stored click log (repeated ids count once)."""
    log = history(spark, tables_dir).distinct()
    return batch.totals_from_click_log(log)


def totals_snapshot_parse(spark, tables_dir):
    """The existing totals table with its JSON text maps parsed into typed maps."""
    return batch.take_over_totals(snapshot(spark, tables_dir), scratch_path(spark, "snapshot"))


def totals_takeover_merge(spark, tables_dir):
    """Merge the message archive into the existing totals table in one batch."""
    return batch.run_takeover_merge(spark, messages(spark, tables_dir), snapshot(spark, tables_dir),
                                    scratch_path(spark, "takeover"))


def totals_upsert_staging(spark, tables_dir):
    """Staging rows (absolute totals as JSON text) for links touched by the archive."""
    return batch.run_staged_upsert(spark, messages(spark, tables_dir), snapshot(spark, tables_dir),
                                   scratch_path(spark, "staging"))


def daily_incremental_totals(spark, tables_dir):
    """Merge each UTC day of messages into the totals in its own run, in day order."""
    return batch.run_daily_merges(spark, messages(spark, tables_dir), snapshot(spark, tables_dir),
                                  scratch_path(spark, "daily"), rerun_days=1)


def referer_map_sizes(spark, tables_dir):
    """Key counts and JSON size of each link's merged maps."""
    merged = totals.totals_from_cells(windows.window_cells(messages(spark, tables_dir)),
                                      previous=totals_snapshot_parse(spark, tables_dir))
    return merged.select("short_id", F.size("countries").cast("long").alias("country_keys"),
                         F.size("referers").cast("long").alias("referer_keys"),
                         F.char_length(map_to_json(F.col("referers"))).cast("long").alias("referers_chars"))


# --------------------------------------------------------------- reports

def top_links_by_clicks(spark, tables_dir):
    return reports.top_links_by_clicks(messages(spark, tables_dir))


def top_referers_per_link(spark, tables_dir):
    return reports.top_referers_per_link(messages(spark, tables_dir))


def clicks_per_creator(spark, tables_dir):
    return reports.clicks_per_creator(messages(spark, tables_dir))


def creator_top_links(spark, tables_dir):
    return reports.creator_top_links(messages(spark, tables_dir))


def hourly_link_series(spark, tables_dir):
    return reports.hourly_link_series(messages(spark, tables_dir))


def daily_clicks_rollup(spark, tables_dir):
    return reports.daily_clicks_rollup(messages(spark, tables_dir))


def unique_visitors_per_link(spark, tables_dir):
    return reports.unique_visitors_per_link(messages(spark, tables_dir))


def cumulative_daily_clicks(spark, tables_dir):
    return reports.cumulative_daily_clicks(messages(spark, tables_dir))


def day_over_day_change(spark, tables_dir):
    return reports.day_over_day_change(messages(spark, tables_dir))


def link_activity_span(spark, tables_dir):
    return reports.link_activity_span(messages(spark, tables_dir))


def top_links_per_hour(spark, tables_dir):
    return reports.top_links_per_hour(messages(spark, tables_dir))


def referer_host_rollup(spark, tables_dir):
    return reports.referer_host_rollup(messages(spark, tables_dir))


def request_host_breakdown(spark, tables_dir):
    return reports.request_host_breakdown(messages(spark, tables_dir))


def user_agent_top(spark, tables_dir):
    return reports.user_agent_top(messages(spark, tables_dir))


def heavy_ip_report(spark, tables_dir):
    return reports.heavy_ip_report(messages(spark, tables_dir))


def repeat_clicker_share(spark, tables_dir):
    return reports.repeat_clicker_share(messages(spark, tables_dir))


def referer_null_share(spark, tables_dir):
    return reports.referer_null_share(messages(spark, tables_dir))


def inter_click_gap_stats(spark, tables_dir):
    return reports.inter_click_gap_stats(messages(spark, tables_dir))


def edited_link_report(spark, tables_dir):
    return reports.edited_link_report(messages(spark, tables_dir))


def new_links_report(spark, tables_dir):
    return reports.new_links_report(messages(spark, tables_dir), snapshot(spark, tables_dir))


def dormant_links(spark, tables_dir):
    return reports.dormant_links(messages(spark, tables_dir), snapshot(spark, tables_dir))


def history_vs_stream_growth(spark, tables_dir):
    return reports.history_vs_stream_growth(history(spark, tables_dir), messages(spark, tables_dir))


def snapshot_reconciliation(spark, tables_dir):
    return reports.snapshot_reconciliation(snapshot(spark, tables_dir), history(spark, tables_dir))


# ----------------------------------------------------------- stream health

def redelivery_report(spark, tables_dir):
    return quality.redelivery_report(messages(spark, tables_dir))


def late_message_report(spark, tables_dir):
    return quality.late_message_report(messages(spark, tables_dir))


def partition_skew_report(spark, tables_dir):
    return quality.partition_skew_report(messages(spark, tables_dir))


def message_key_mismatch(spark, tables_dir):
    return quality.message_key_mismatch(messages(spark, tables_dir))


# --------------------------------------------------------------- sketches

def approx_unique_visitors(spark, tables_dir):
    return sketches.approx_unique_visitors(messages(spark, tables_dir))


def approx_distinct_referers_per_link(spark, tables_dir):
    return sketches.approx_distinct_referers_per_link(messages(spark, tables_dir))


def approx_top_referers(spark, tables_dir):
    return sketches.approx_top_referers(messages(spark, tables_dir))


def approx_window_count_quantiles(spark, tables_dir):
    return sketches.approx_window_count_quantiles(messages(spark, tables_dir))


def visitor_sessions(spark, tables_dir):
    """Each visitor's clicks grouped into visits."""
    return reports.visitor_sessions(messages(spark, tables_dir))


def campaign_clicks(spark, tables_dir):
    """Clicks, links and visitors per marketing campaign over the click log and the new messages."""
    return reports.campaign_clicks(history(spark, tables_dir), messages(spark, tables_dir))


def ingest_gap_report(spark, tables_dir):
    """Stretches of the stream that the live job never processed, and the clicks lost in each."""
    return quality.ingest_gaps(messages(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "message_ingest")))


def click_log_day_backfill(spark, tables_dir):
    """Totals of each week on record, rebuilt from the days of the click log that it covers."""
    return batch.run_weekly_backfills(spark, history(spark, tables_dir), scratch_path(spark, "backfill"))


# ---------------------------------------------- visitors, over all clicks on record

def click_spikes(spark, tables_dir):
    """Hours in which a link got far more clicks than in the day before."""
    return reports.click_spikes(messages(spark, tables_dir))


def link_audience(spark, tables_dir):
    """Each link's clicks by referring site, operating system and browser."""
    return visitors.link_audience(history(spark, tables_dir), messages(spark, tables_dir))


def valid_click_totals(spark, tables_dir):
    """Daily clicks per link without those of programs and double clicks."""
    return visitors.valid_click_totals(history(spark, tables_dir), messages(spark, tables_dir))


def visitor_retention(spark, tables_dir):
    """Visitors by the week of their first click, followed week by week."""
    return visitors.visitor_retention(history(spark, tables_dir), messages(spark, tables_dir))


# ------------------------------------------------------- upkeep of stored tables

def click_log_retention(spark, tables_dir, cutoff=dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)):
    """The stored click log with shortened addresses and referers before ``cutoff``."""
    return upkeep.run_click_log_retention(history(spark, tables_dir), cutoff, scratch_path(spark, "retention"))


def totals_gap_repair(spark, tables_dir):
    """Totals of the live job with the clicks that it never processed."""
    archive = messages(spark, tables_dir)
    ingest = spark.read.parquet(table_path(tables_dir, "message_ingest"))
    live_log = batch.enriched_clicks(at_ingest_time(archive, ingest))
    return upkeep.run_gap_repair(archive, live_log, snapshot(spark, tables_dir), scratch_path(spark, "gap-repair"))
