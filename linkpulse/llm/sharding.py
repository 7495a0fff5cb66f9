"""Cut a corpus into shards of equal bytes with a k-d tree over document metadata."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkpulse.llm.storage import stored

#: A point's place in a dimension: 30 bits of value, then 32 bits of hash that part equal values.
VALUE_BITS, HASH_BITS = 30, 32
#: Bits of a place that one pass over the points settles.
PASS_BITS = 16
#: Rows of a shard are numbered in separate runs of about this many bytes, or rows where these are short.
RUN_BYTES, RUN_ROWS = 1 << 26, 1 << 18


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; null has only the end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def descend(points: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Follow the splits of each level from node 0; ``node`` is where a point ends up."""
    points = points.withColumn("node", F.lit(0))
    for splits in levels:
        place = F.element_at("places", F.col("axis"))
        points = points.join(F.broadcast(splits), "node", "left").withColumn(
            "node", F.when(place > F.col("at"), F.col("right")).otherwise(F.col("node"))).drop("axis", "at", "right")
    return points


def weighted_splits(points: DataFrame, targets: DataFrame) -> dict[int, int]:
    """The smallest place in each node at which the bytes up to it reach the node's ``left_bytes``.

    Each pass adds up the bytes by the next bits of the place and keeps, in each node, the one
    value in which the target lies; only one row per node comes back.
    """
    spark, width = points.sparkSession, VALUE_BITS + HASH_BITS
    points = points.join(F.broadcast(targets), "node").withColumn("place", F.element_at("places", F.col("axis")))
    known = [(r["node"], 0, r["left_bytes"]) for r in targets.collect()]
    while width > 0:
        step = min(PASS_BITS, width)
        prefixes = spark.createDataFrame(known, "node int, prefix long, rest long")
        inside = points.select("node", "place", "size").join(F.broadcast(prefixes), "node").where(
            F.shiftright("place", width) == F.col("prefix"))
        width -= step
        bins = inside.groupBy("node", "rest", F.shiftright("place", width).alias("bin")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(W.partitionBy("node").orderBy("bin"))
        reached = bins.withColumn("upto", upto).where("upto >= rest").groupBy("node").agg(
            F.min(F.struct("bin", F.expr("rest - upto + size").alias("rest"))).alias("first"))
        known = [(r["node"], r["first"]["bin"], r["first"]["rest"]) for r in reached.collect()]
    return {node: place for node, place, _ in known}


def shard_by_metadata(docs: DataFrame, dimensions: dict[str, Column], target_bytes: int) -> DataFrame:
    """Add ``shard`` and ``slot`` (place within the shard, from 0 without gaps) to each document.

    ``docs`` needs ``doc_id`` and ``size`` in bytes; ``dimensions`` are numeric metadata.
    A node that still needs several shards is split along the dimension in which its documents
    spread widest, relative to the whole corpus, where its bytes divide in proportion to the
    shards on either side.  That is the weighted median, or next to it where the number of
    shards is odd.  Splitting ends when each leaf has about ``target_bytes``.

    Documents with equal values are parted by a hash of their id, so shards stay even when one value
    holds much of the corpus; rows that repeat an id stay together.  Null and NaN metadata count as the
    lowest value, a null size as 0.  An empty table gives an empty result.  Existing columns
    ``shard`` and ``slot`` are replaced.  The driver holds one row per node of the tree.
    """
    spark, names = docs.sparkSession, list(dimensions)
    docs = docs.drop("shard", "slot")
    value = {n: F.nanvl(c.cast("double"), F.lit(None).cast("double")) for n, c in dimensions.items()}
    size = F.coalesce("size", F.lit(0)).cast("long")
    raw = stored(docs.select("doc_id", size.alias("size"), F.struct(*[value[n].alias(n) for n in names]).alias("meta")), "sharding-points")
    whole = raw.agg(F.count("*").alias("rows"), F.sum("size").alias("size"), *[f(f"meta.{n}").alias(f"{k}_{n}") for n in names for k, f in (("lo", F.min), ("hi", F.max))]).first()
    shards = max(1, math.ceil((whole["size"] or 0) / target_bytes))

    def places(column) -> Column:
        scaled = [F.coalesce((column(n) - (whole[f"lo_{n}"] or 0.0)) / ((whole[f"hi_{n}"] or 0.0) - (whole[f"lo_{n}"] or 0.0) or 1.0), F.lit(0.0)) for n in names]
        return F.array(*[F.shiftleft((s * (2**VALUE_BITS - 1)).cast("long"), HASH_BITS) + F.pmod(F.xxhash64("doc_id"), F.lit(2**HASH_BITS)) for s in scaled])

    points = raw.select("size", places(lambda n: F.col(f"meta.{n}")).alias("places"))
    levels, leaves = [], {0: shards}
    while any(n > 1 for n in leaves.values()):
        spread = [(F.max(F.col("places")[i]) - F.min(F.col("places")[i])).alias(f"spread_{i}") for i in range(len(names))]
        nodes = descend(points, levels).groupBy("node").agg(F.sum("size").alias("size"), *spread).collect()
        wanted = [(r["node"], 1 + max(range(len(names)), key=lambda i: r[f"spread_{i}"]), r["size"] * (leaves[r["node"]] // 2) // leaves[r["node"]])
                  for r in nodes if leaves[r["node"]] > 1]
        targets = spark.createDataFrame(wanted, "node int, axis int, left_bytes long")
        at, splits = weighted_splits(descend(points, levels), targets), []
        grown = {node: n for node, n in leaves.items() if n == 1}
        for node, axis, _ in wanted:
            left = leaves[node] // 2
            grown |= {node: left, node + left: leaves[node] - left}
            splits.append((node, axis, at[node], node + left))
        levels.append(spark.createDataFrame(splits, "node int, axis int, at long, right int"))
        leaves = grown

    runs_per_shard = 1 + max((whole["size"] or 0) // RUN_BYTES, whole["rows"] // RUN_ROWS) // shards
    run = F.pmod(F.xxhash64("doc_id", F.lit("run")), F.lit(runs_per_shard)).alias("run")
    placed = descend(raw.select(run, places(lambda n: F.col(f"meta.{n}")).alias("places")), levels)
    runs = placed.groupBy("node", "run").agg(F.count("*").alias("n"))
    ahead = F.sum("n").over(W.partitionBy("node").orderBy("run")) - F.col("n")
    runs = stored(runs.select("node", "run", ahead.alias("ahead")), "sharding-runs")
    rows = descend(docs.select(F.struct("*").alias("row"), run, places(lambda n: value[n]).alias("places")), levels)
    number = F.row_number().over(W.partitionBy("node", "run").orderBy("row.doc_id")) - 1
    return rows.withColumn("number", number).join(runs, ["node", "run"]).select(
        "row.*", F.col("node").alias("shard"), (F.col("ahead") + F.col("number")).alias("slot"))
