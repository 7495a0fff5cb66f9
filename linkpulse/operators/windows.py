"""10 second tumbling windows per link: counts, counted cells and histograms.

Plan shape.  Clicks are hash-partitioned once on ``(short_id, window_start)``;
position deduplication, the per-cell counts and the per-window histograms all
group by supersets of those columns, so the whole window stage runs after a
single exchange.  A popular link is spread over its many windows, so no task
holds more than one window's worth of one link.

Histograms are built from counted cells ``(short_id, window_start, dim, key,
n)`` rather than raw clicks: memory grows with distinct keys per window, not
with traffic.  A window's referer map is blanked to ``{}`` when any of its
clicks has a null referer (``null_key=None``), or null referers are counted
under a label (``null_key="(none)"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.json_maps import empty_count_map, entries_to_map, map_to_json
from linkpulse.functions.time import WINDOW_SECONDS, window_start
from linkpulse.operators.clicks import DEFAULT_COUNTRY
from linkpulse.operators.messages import accepted_rows, distinct_positions

WINDOW_KEYS = ["short_id", "window_start"]
DIMENSIONS = ("country", "referer")
NULL_LABEL = "(none)"


def windowed_clicks(messages: DataFrame, seconds: int = WINDOW_SECONDS,
                    country: Column | None = None) -> DataFrame:
    """Accepted clicks with their window, clustered by ``(short_id, window_start)``.

    Columns: position, ``short_id``, ``window_start``, ``country``, ``referer``.
    The messages are counted first (for Parquet, from its footers), to deal them over enough tasks.
    """
    accepted = accepted_rows(messages, ["event_ts", "short_id", "referer"])
    tagged = accepted.select(
        "topic_partition", "topic_offset", "short_id",
        window_start(F.col("event_ts"), seconds).alias("window_start"),
        (country if country is not None else F.lit(DEFAULT_COUNTRY)).alias("country"),
        "referer",
    )
    return distinct_positions(tagged, WINDOW_KEYS, rows=messages.count())


def cells_from_clicks(clicks: DataFrame, time_col: str | None = None,
                      seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Count clicks per ``(short_id, window_start, dim, key)``; null keys kept.

    ``clicks`` needs ``short_id``, ``country``, ``referer`` and either
    ``window_start`` or a time column named by ``time_col``.  Every click
    gives one ``country`` cell and one ``referer`` cell.
    """
    if time_col is not None:
        clicks = clicks.withColumn("window_start", window_start(F.col(time_col), seconds))
    pairs = clicks.select(
        "short_id", "window_start",
        F.inline(F.array(
            F.struct(F.lit("country").alias("dim"), F.col("country").alias("key")),
            F.struct(F.lit("referer").alias("dim"), F.col("referer").alias("key")),
        )),
    )
    return (pairs.groupBy("short_id", "window_start", "dim", "key")
            .agg(F.count(F.lit(1)).alias("n")))


def window_cells(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Counted cells of the accepted clicks of ``messages``."""
    return cells_from_clicks(windowed_clicks(messages, seconds))


def window_counts(messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Accepted clicks per ``(short_id, window_start)``; empty windows have no row."""
    return (windowed_clicks(messages, seconds)
            .groupBy(*WINDOW_KEYS).agg(F.count(F.lit(1)).alias("count")))


def label_null_keys(cells: DataFrame, label: str | None, dims=("referer",)) -> DataFrame:
    """Replace null keys of ``dims`` by ``label`` and re-sum; no-op when ``label`` is None."""
    if label is None:
        return cells
    relabelled = cells.withColumn(
        "key", F.when(F.col("dim").isin(*dims) & F.col("key").isNull(), F.lit(label))
        .otherwise(F.col("key")))
    return (relabelled.groupBy("short_id", "window_start", "dim", "key")
            .agg(F.sum("n").alias("n")))


def mark_blanked(cells: DataFrame) -> DataFrame:
    """Add ``blanked``: the cell's (link, window, dim) holds a null key.

    A map with a null key cannot be rendered, so the whole window map of that
    dimension is dropped; its clicks still count.
    """
    group = Window.partitionBy("short_id", "window_start", "dim")
    return cells.withColumn("blanked", F.max(F.col("key").isNull()).over(group))


def window_histograms(cells: DataFrame) -> DataFrame:
    """One row per ``(short_id, window_start)``: count and both maps (``{}`` when blanked)."""
    per_dim = (cells.groupBy("short_id", "window_start", "dim")
               .agg(F.sum("n").alias("n"),
                    F.max(F.col("key").isNull()).alias("blanked"),
                    F.collect_list(F.when(F.col("key").isNotNull(),
                                          F.struct(F.col("key"), F.col("n")))).alias("entries")))
    per_dim = per_dim.withColumn(
        "hist", F.when(F.col("blanked"), empty_count_map()).otherwise(entries_to_map(F.col("entries"))))
    return (per_dim.groupBy(*WINDOW_KEYS)
            .agg(F.max(F.when(F.col("dim") == "country", F.col("n"))).alias("count"),
                 F.first(F.when(F.col("dim") == "country", F.col("hist")), True).alias("countries"),
                 F.first(F.when(F.col("dim") == "referer", F.col("hist")), True).alias("referers"))
            .select(*WINDOW_KEYS, "count",
                    F.coalesce("countries", empty_count_map()).alias("countries"),
                    F.coalesce("referers", empty_count_map()).alias("referers")))


def window_aggregates(messages: DataFrame, seconds: int = WINDOW_SECONDS,
                      null_key: str | None = None) -> DataFrame:
    """Per link and window: count, country map and referer map (typed maps)."""
    cells = label_null_keys(window_cells(messages, seconds), null_key)
    return window_histograms(cells)


def window_aggregates_json(aggregates: DataFrame) -> DataFrame:
    """Render the maps of window aggregates as compact, key-sorted JSON text."""
    return aggregates.select(*WINDOW_KEYS, "count",
                             map_to_json(F.col("countries")).alias("countries"),
                             map_to_json(F.col("referers")).alias("referers"))


def country_histogram(messages: DataFrame) -> DataFrame:
    """Per link and window, clicks per country tag."""
    return window_aggregates(messages).select(*WINDOW_KEYS, "countries")


def referer_histogram(messages: DataFrame) -> DataFrame:
    """Per link and window, clicks per exact referer; ``{}`` when any referer is null."""
    return window_aggregates(messages).select(*WINDOW_KEYS, "referers")
