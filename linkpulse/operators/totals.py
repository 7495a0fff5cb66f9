"""Running per-link totals: an additive click count and two merged histograms.

The totals upsert adds the click count but, for the maps, lets each incoming
window's value of a key *replace* the stored one.  A key's value is therefore
its count in the latest window (by start) whose map holds it.  That merge is
associative but not commutative, so it is computed from window order, never
from arrival order.

Everything is expressed over one *ledger* of rows

    short_id, dim, key, n, seq, clicks

* a map entry candidate: ``dim``/``key``/``n`` with ``seq`` the window start
  in microseconds (null when the window's map was blanked, so the entry can
  never win);
* a click count contribution: ``clicks`` (zero on pure entry rows).

Existing totals become ledger rows with the smallest possible ``seq``, so any
window wins over them.  Two aggregations finish the job: per ``(short_id,
dim, key)`` the winning value (``max_by`` over ``seq``) or the sum, then per
``short_id`` the count and both maps.  Both aggregations are partial
(map-side) first, so a popular link is reduced before each shuffle; the final
stage shuffles one row per distinct key of a link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.json_maps import empty_count_map, entries_to_map, map_to_json, parse_count_map
from linkpulse.operators.windows import label_null_keys, mark_blanked

MERGE_MODES = ("overwrite", "add")
# Ordering value of stored totals: older than every window.
SNAPSHOT_SEQ = -(2 ** 63)

LEDGER_COLUMNS = ["short_id", "dim", "key", "n", "seq", "clicks"]


def ledger_from_cells(cells: DataFrame, null_key: str | None = None) -> DataFrame:
    """Ledger rows from counted cells.

    With ``null_key=None`` a null key blanks its window's map for that
    dimension; with a label, null keys count under it and nothing is blanked.
    Click counts come from the ``country`` cells (one per click).
    """
    cells = mark_blanked(label_null_keys(cells, null_key, dims=("country", "referer")))
    return cells.select(
        "short_id", "dim", "key", "n",
        F.when(~F.col("blanked"), F.unix_micros(F.col("window_start"))).alias("seq"),
        F.when(F.col("dim") == "country", F.col("n")).otherwise(F.lit(0)).cast("long").alias("clicks"),
    )


def ledger_from_totals(totals: DataFrame) -> DataFrame:
    """Ledger rows from typed totals (``short_id, count, countries, referers``)."""
    count_rows = totals.select(
        "short_id", F.lit(None).cast("string").alias("dim"), F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("long").alias("n"), F.lit(None).cast("long").alias("seq"),
        F.col("count").cast("long").alias("clicks"))
    entries = totals.select(
        "short_id",
        F.inline(F.concat(
            F.transform(F.map_entries(F.coalesce("countries", empty_count_map())),
                        lambda e: F.struct(F.lit("country").alias("dim"), e["key"].alias("key"),
                                           e["value"].alias("n"))),
            F.transform(F.map_entries(F.coalesce("referers", empty_count_map())),
                        lambda e: F.struct(F.lit("referer").alias("dim"), e["key"].alias("key"),
                                           e["value"].alias("n"))),
        )))
    entry_rows = entries.select(
        "short_id", "dim", "key", F.col("n").cast("long").alias("n"),
        F.lit(SNAPSHOT_SEQ).cast("long").alias("seq"), F.lit(0).cast("long").alias("clicks"))
    return count_rows.unionByName(entry_rows)


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """One ledger row per ``(short_id, dim, key)`` that folds like the rows it replaces.

    Keeps the value of the latest ordered entry (``max_by`` ignores null
    ``seq``, i.e. blanked entries) with its ``seq``, and the summed clicks.
    Folding compacted rows together with newer rows gives the same totals
    under ``merge="overwrite"`` as folding all original rows.
    """
    return (ledger.groupBy("short_id", "dim", "key")
            .agg(F.max_by(F.col("n"), F.col("seq")).alias("n"), F.max("seq").alias("seq"),
                 F.sum("clicks").cast("long").alias("clicks"))
            .select(*LEDGER_COLUMNS))


def totals_from_ledger(ledger: DataFrame, merge: str = "overwrite") -> DataFrame:
    """Fold ledger rows into one totals row per link (typed maps, never null)."""
    if merge not in MERGE_MODES:
        raise ValueError(f"merge must be one of {MERGE_MODES}, got {merge!r}")
    if merge == "overwrite":
        value = F.max_by(F.col("n"), F.col("seq"))
    else:
        value = F.sum(F.when(F.col("key").isNotNull() & F.col("seq").isNotNull(), F.col("n")))
    per_key = (ledger.groupBy("short_id", "dim", "key")
               .agg(value.alias("value"), F.sum("clicks").alias("clicks")))
    entry = F.struct(F.col("key"), F.col("value"))
    keep = F.col("key").isNotNull() & F.col("value").isNotNull()
    per_link = (per_key.groupBy("short_id")
                .agg(F.sum("clicks").cast("long").alias("count"),
                     F.collect_list(F.when(keep & (F.col("dim") == "country"), entry)).alias("c"),
                     F.collect_list(F.when(keep & (F.col("dim") == "referer"), entry)).alias("r")))
    return per_link.select("short_id", "count",
                           entries_to_map(F.col("c")).alias("countries"),
                           entries_to_map(F.col("r")).alias("referers"))


def totals_from_cells(cells: DataFrame, merge: str = "overwrite",
                      null_key: str | None = None, previous: DataFrame | None = None) -> DataFrame:
    """Per-link totals from counted cells, optionally merged onto existing totals.

    ``merge="overwrite"`` reproduces the upsert: count adds, map entries take
    the latest window's value.  ``merge="add"`` sums map entries instead
    (lifetime histograms).  ``previous`` totals are the starting state; links
    without new cells keep their row unchanged.
    """
    ledger = ledger_from_cells(cells, null_key)
    if previous is not None:
        ledger = ledger_from_totals(previous).unionByName(ledger)
    return totals_from_ledger(ledger, merge)


def totals_to_json(totals: DataFrame) -> DataFrame:
    """Render both maps of totals as compact, key-sorted JSON text."""
    return totals.select("short_id", "count",
                         map_to_json(F.col("countries")).alias("countries"),
                         map_to_json(F.col("referers")).alias("referers"))


def parse_totals_text(totals_text: DataFrame) -> DataFrame:
    """Typed totals from a totals table that stores its maps as JSON text.

    Adds ``valid``: false when either map text is not a JSON object of integers.
    """
    countries = parse_count_map(F.col("countries"))
    referers = parse_count_map(F.col("referers"))
    return totals_text.select(
        "short_id", F.col("count").cast("long").alias("count"),
        countries.alias("countries"), referers.alias("referers"),
        (countries.isNotNull() & referers.isNotNull()).alias("valid"))


def load_totals(totals_text: DataFrame) -> DataFrame:
    """Typed totals with invalid rows left out (see ``invalid_totals_rows`` to report them)."""
    parsed = parse_totals_text(totals_text)
    return parsed.where(F.col("valid")).drop("valid")


def invalid_totals_rows(totals_text: DataFrame) -> DataFrame:
    """Rows of a totals table whose map text is not a JSON object of integers."""
    valid = parse_count_map(F.col("countries")).isNotNull() & parse_count_map(F.col("referers")).isNotNull()
    return totals_text.where(~valid)
