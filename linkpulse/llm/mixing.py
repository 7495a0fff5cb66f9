"""Mix document sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkpulse.llm.storage import stored

#: The first bits of the hash cut each source's shuffled order into parts, so that no task holds a whole source.
PART_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``weight`` and ``target`` size of each source (one row per source, with ``source_size``).

    The sources share ``share`` times the size of all of them by weight, but none gets more
    than ``most`` times its own size.  With the sources in the order in which they reach that
    limit, the level that the others share is the largest of the levels found when the first
    0, 1, 2, ... sources are full.
    """
    every = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    position = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumns({
        "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int")),
        "budget": share * F.sum("source_size").over(every),
    }).withColumn("full", most * F.col("source_size"))
    order = W.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    taken = F.sum("full").over(order.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("full")
    others = F.sum("weight").over(order.rowsBetween(W.currentRow, W.unboundedFollowing))
    level = weighted.withColumn("level", (F.col("budget") - taken) / others)
    return level.withColumn("target", F.least("full", F.col("weight") * F.max("level").over(every))).drop("full", "level")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1,), share: float = 1.0, most: int = 1,
                seed: int = 17) -> DataFrame:
    """Add how often the mix takes each document (``copies``), with ``source_size`` and ``target``.

    ``docs`` needs ``doc_id``, ``source`` and ``size``.  ``weights`` go to the sources in
    code-point order, null last, and repeat.  Every source's documents are shuffled by a hash of
    their id and queued up to ``most`` times over.  A document is due at a virtual time: the
    size that its source has sent when half of the document is out, divided by the source's weight.
    Sorted by that time over all sources, the queue is cut where its size reaches the
    budget, ``share`` times the size of all documents.

    The cut falls at one place in each source's order, so documents are picked by comparing their
    own hash with it, and texts are never shuffled.  Reruns pick the same documents, and rows that repeat
    an id are taken together.  Null counts as a source of its own; a null or zero size takes
    nothing from the budget.  An empty table stays empty.  Existing columns of the
    new names are replaced.
    """
    turn = F.xxhash64("doc_id", F.lit(seed))
    docs = docs.drop("copies", "source_size", "target")
    queue = docs.select("source", turn.alias("turn"), F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                        F.shiftrightunsigned(turn, 64 - PART_BITS).alias("part"))
    queue = stored(queue, "mixing-queue")
    parts = queue.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    sources = stored(source_targets(sizes, weights, share, most), "mixing-sources")

    # The part numbers follow the unsigned order of the hash; within a part, signed order agrees with it.
    ahead = F.sum("part_size").over(W.partitionBy("source").orderBy("part")) - F.col("part_size")
    parts = stored(parts.withColumn("ahead", ahead), "mixing-parts")
    within = F.sum("size").over(W.partitionBy("source", "part").orderBy("turn").rowsBetween(W.unboundedPreceding, W.currentRow))
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    placed = queue.withColumn("within", within)
    placed = placed.join(parts, same(placed, parts, "source", "part")).select(
        placed["*"], (F.col("ahead") + F.col("within") - F.col("size") / 2).alias("sent"))
    due = placed.join(sources, same(placed, sources, "source")).select(
        placed["*"], "weight", "source_size", "budget", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("round"))
    due = due.withColumn("due", (F.col("round") * F.col("source_size") + F.col("sent")) / F.col("weight"))

    order = ["due", "source", "round", "part", "turn"]
    line = due.select(*order, "size", "budget").repartitionByRange(*order).withColumn("stretch", F.spark_partition_id())
    line = stored(line, "mixing-line")
    stretches = line.groupBy("stretch").agg(F.sum("size").alias("stretch_size"))
    before = F.sum("stretch_size").over(W.orderBy("stretch")) - F.col("stretch_size")
    total = F.sum("size").over(W.partitionBy("stretch").orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow))
    sent = line.withColumn("total", total).join(stretches.withColumn("before", before), "stretch")
    cuts = sent.where(F.col("before") + F.col("total") <= F.col("budget")).groupBy("source").agg(
        F.max(F.struct("round", "part", "turn")).alias("cut"))
    sources = stored(sources.join(cuts, same(sources, cuts, "source"), "left").select(sources["*"], "cut"), "mixing-cuts")

    here = F.struct(F.shiftrightunsigned(turn, 64 - PART_BITS).alias("part"), turn.alias("turn"))
    copies = F.col("cut.round") + F.when(here <= F.struct("cut.part", "cut.turn"), 1).otherwise(0)
    return docs.join(sources, same(docs, sources, "source"), "left").select(
        docs["*"], "source_size", "target", F.coalesce(copies, F.lit(0)).alias("copies"))
