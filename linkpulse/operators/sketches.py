"""Approximate figures from mergeable sketches, computed in one pass.

All sketches are built-in aggregate functions whose partial states merge, so
each report is a single aggregation with map-side partial aggregation: a hot
link or a hot referer is folded into a small fixed-size sketch before any
shuffle.

* distinct counts: DataSketches HLL (``hll_sketch_agg``), relative standard
  error about ``1.04 / sqrt(2**lg_k)`` -- 1.6% at the default ``lg_k=12``;
  small sets are kept exactly.
* heavy hitters: DataSketches frequent items (``approx_top_k``); the count
  error is bounded by about ``3.5 / max_tracked`` of all rows.
* quantiles: ``percentile_approx`` with rank error ``1 / accuracy``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.operators.messages import accepted_messages, accepted_rows
from linkpulse.operators.windows import window_counts


def _distinct_estimate(col: str, lg_k: int):
    # The HLL sketch ignores empty strings; a one-character prefix keeps ""
    # as a value of its own (nulls stay null and are not counted).
    tagged = F.concat(F.lit("#"), F.col(col))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_k)), F.lit(0)).cast("long")


def approx_unique_visitors(messages: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per link: exact clicks and the estimated number of distinct non-null addresses."""
    clicks = accepted_messages(messages, ["short_id", "ip_address"])
    return clicks.groupBy("short_id").agg(F.count(F.lit(1)).alias("clicks"),
                                          _distinct_estimate("ip_address", lg_k).alias("visitors"))


def approx_distinct_referers_per_link(messages: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per link: estimated number of distinct non-null referer strings (``""`` counts)."""
    clicks = accepted_rows(messages, ["short_id", "referer"])  # copies do not change a distinct count
    return clicks.groupBy("short_id").agg(_distinct_estimate("referer", lg_k).alias("referers"))


def approx_top_referers(messages: DataFrame, report_share: float = 0.0075,
                        max_tracked: int = 10_000, groups: int = 32) -> DataFrame:
    """Heavy-hitter referers over all accepted clicks, with estimated click counts.

    A referer is reported when its estimated count reaches ``report_share`` of
    all accepted clicks.  With the default sketch size the estimate is within
    about 0.035% of all clicks, so every referer with at least 1% of the
    clicks is reported and none with less than 0.5%.
    """
    # No more than 1 / report_share referers can reach that share; twice as many leaves room for the error.
    max_reported = math.ceil(2 / report_share)
    clicks = accepted_messages(messages, ["referer"])
    # All clicks of a referer are in one group, so groups need no merging; their clicks add up to the total.
    sketch = clicks.groupBy(F.pmod(F.xxhash64("referer"), F.lit(groups))).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.expr(f"approx_top_k(referer, {int(max_reported)}, {max(int(max_tracked), max_reported)})").alias("top"))
    total = F.sum("clicks").over(Window.partitionBy())
    items = sketch.select(total.alias("total"), "top").select("total", F.explode("top").alias("item"))
    return (items.where(F.col("item.item").isNotNull()
                        & (F.col("item.count") >= F.col("total") * F.lit(report_share)))
            .select(F.col("item.item").alias("referer"), F.col("item.count").cast("long").alias("clicks")))


def approx_window_count_quantiles(messages: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per link: number of non-empty windows and the approximate p50, p90, p99 window count."""
    counts = window_counts(messages)
    per_link = counts.groupBy("short_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return per_link.select("short_id", "windows",
                           F.col("q")[0].cast("long").alias("p50"),
                           F.col("q")[1].cast("long").alias("p90"),
                           F.col("q")[2].cast("long").alias("p99"))
