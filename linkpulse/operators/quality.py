"""Stream-health reports: redeliveries, late messages, partition skew, key mismatches.

These look at broker positions rather than links.  A topic partition can be
arbitrarily large, so nothing here sorts a whole partition in one task: the
"largest earlier time" of the late-message report is a two-level prefix
maximum over fixed-size offset blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.decode import REASONS
from linkpulse.operators.messages import POSITION, accepted_messages, decode_messages, distinct_positions

# Offsets per block of the late-message prefix maximum.
OFFSET_BLOCK = 100_000


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Positions stored more than once, with their number of copies."""
    return (messages.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_message_report(messages: DataFrame, tolerance_ms: int = 5_000,
                        block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages produced more than ``tolerance_ms`` before a message at a lower offset.

    For each distinct position, the largest ``event_ts`` among lower offsets
    of its partition is the maximum of (a) the maxima of all earlier offset
    blocks and (b) the running maximum inside its own block.
    """
    stored = messages.select(*POSITION, "event_ts",
                             F.floor(F.col("topic_offset") / F.lit(block)).alias("block"))
    rows = distinct_positions(stored, ["topic_partition", "block"])
    block_max = rows.groupBy("topic_partition", "block").agg(F.max("event_ts").alias("block_max"))
    earlier_blocks = Window.partitionBy("topic_partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = block_max.select("topic_partition", "block",
                             F.max("block_max").over(earlier_blocks).alias("carry"))
    inside = Window.partitionBy("topic_partition", "block").orderBy("topic_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    with_prev = (rows.withColumn("running", F.max("event_ts").over(inside))
                 .join(carry, ["topic_partition", "block"], "left"))
    prev_max = F.greatest(F.col("running"), F.col("carry"))
    behind = F.unix_millis(prev_max) - F.unix_millis(F.col("event_ts"))
    return (with_prev.withColumn("behind_ms", behind)
            .where(F.col("behind_ms") > tolerance_ms)
            .select(*POSITION, "event_ts", "behind_ms"))


def partition_skew_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: stored rows, distinct messages, accepted clicks, offset range."""
    decoded = decode_messages(messages).select(*POSITION, F.col("reason").isNull().alias("ok"))
    per_position = decoded.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("rows"),
                                                  F.max("ok").alias("ok"))
    return per_position.groupBy("topic_partition").agg(
        F.sum("rows").alias("stored_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("ok"), 1)).alias("accepted"),
        F.min("topic_offset").alias("min_offset"),
        F.max("topic_offset").alias("max_offset"))


def message_key_mismatch(messages: DataFrame) -> DataFrame:
    """Accepted messages whose broker key differs from the payload's short_id."""
    accepted = accepted_messages(messages, ["msg_key", "short_id"])
    return (accepted.where(F.col("msg_key").isNotNull() & (F.col("msg_key") != F.col("short_id")))
            .select(*POSITION, "msg_key", "short_id"))


def strict_stop_points(messages: DataFrame) -> DataFrame:
    """Where the fail-fast decoder would stop in each topic partition that holds a rejected message.

    Gives the first rejected offset and its reason, and the accepted messages before and after it: the
    clicks that a strict job could still deliver and those it never reaches.
    """
    reasons = F.array(*[F.lit(r) for r in REASONS])
    code = F.array_position(reasons, F.col("reason")).cast("int")
    per_position = distinct_positions(decode_messages(messages).select(*POSITION, code.alias("code")))
    stop = per_position.where("code is not null").groupBy("topic_partition").agg(
        F.min(F.struct("topic_offset", "code")).alias("stop"))
    offset, accepted = F.col("stop.topic_offset"), F.col("code").isNull()
    counted = per_position.join(stop, "topic_partition").groupBy("topic_partition", "stop").agg(
        F.count(F.when(accepted & (F.col("topic_offset") < offset), 1)).alias("accepted_before"),
        F.count(F.when(accepted & (F.col("topic_offset") > offset), 1)).alias("accepted_after"))
    return counted.select("topic_partition", offset.alias("stop_offset"), F.element_at(reasons, F.col("stop.code")).alias("reason"),
                          "accepted_before", "accepted_after")


def ingest_gaps(messages: DataFrame, ingest: DataFrame, block: int = 100_000) -> DataFrame:
    """Runs of neighbouring messages that have no row in ``ingest``, with the clicks lost in each.

    Neighbours are found within blocks of ``block`` offsets, so no task sorts a whole topic partition; runs that
    reach over the end of a block are then put together from one row per block and run.
    """
    decoded = distinct_positions(decode_messages(messages).select(
        *POSITION, "event_ts", F.when(F.col("reason").isNull(), F.col("short_id")).alias("short_id")))
    seen = ingest.select(*POSITION).distinct().withColumn("seen", F.lit(True))
    marked = decoded.join(seen, POSITION, "left").withColumns({
        "seen": F.coalesce("seen", F.lit(False)), "block": F.floor(F.col("topic_offset") / block)})
    within = Window.partitionBy("topic_partition", "block").orderBy("topic_offset").rowsBetween(Window.unboundedPreceding, 0)
    runs = marked.withColumn("run", F.count(F.when(F.col("seen"), 1)).over(within))
    # Processed messages before a missed one number its run; the blocks before add theirs.
    blocks = marked.groupBy("topic_partition", "block").agg(F.count(F.when(F.col("seen"), 1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("topic_partition").orderBy("block")) - F.col("n")
    missed = runs.where(~F.col("seen")).join(blocks.withColumn("before", before), ["topic_partition", "block"])
    per_link = missed.groupBy("topic_partition", (F.col("before") + F.col("run")).alias("gap"), "short_id").agg(
        F.min("topic_offset").alias("lo"), F.max("topic_offset").alias("hi"), F.count("*").alias("n"),
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    return per_link.groupBy("topic_partition", "gap").agg(
        F.min("lo").alias("first_offset"), F.max("hi").alias("last_offset"), F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("short_id").isNotNull(), F.col("n"))), F.lit(0)).alias("clicks"), F.count("short_id").alias("links"),
        F.min("first").alias("first_event"), F.max("last").alias("last_event")).drop("gap")
