"""The tree of conversation beginnings, with totals of every subtree.

Each distinct sequence of first turns is a node; its parent is the sequence without the last turn.  Conversations
share the nodes of what they have in common, so the tree shows what a cache of prefixes saves.

Subtree totals follow a centroid decomposition.  A component is a node with all below it.  Its centroid is the
deepest node that still carries a given power of two of conversations, the largest that the top carries.  Two
branches cannot both carry that many, so the nodes that do are one path from centroid to top.  Without this path, the component falls
into smaller ones with fewer conversations than that power, which are split in the same way.  A way from any
node to the root therefore meets few paths, at most one for each doubling of the number of conversations.  Every
component's own total is added to the paths above it, and along each path to the nodes from there to its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkpulse.llm.mixing import word_count
from linkpulse.llm.storage import stored

KEY = ["key_1", "key_2"]
NODE = ["conv_id", "depth"]


def turn_keys(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0, with a 128-bit key of all turns up to there and the words of the last one."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # Texts are hashed where they are read, so that only numbers are moved and sorted.
    hashed = turns.select("conv_id", "turn", word_count(text).alias("words"), *[F.xxhash64(F.lit(k), role, text).alias(name) for k, name in enumerate(KEY)])
    order = W.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), *KEY)
    hashed = hashed.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", "words", *[F.xxhash64("depth", name).alias(name) for name in KEY])
    roots = conversations.select("conv_id").union(turns.select("conv_id")).distinct().select(
        "conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("words"), *[F.lit(0).cast("long").alias(name) for name in KEY])
    upto = W.partitionBy("conv_id").orderBy("depth").rowsBetween(W.unboundedPreceding, W.currentRow)
    return hashed.union(roots).withColumns({name: F.bit_xor(name).over(upto) for name in KEY})


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` holds the ``conv_id`` of all conversations,
    those without turns included.  Turns are ordered by ``turn``, null first; those of the same number are in
    an order that depends on their role and text alone.  A null role or text is empty.  Repeated turns are turns like any others.  Conversation ids are whole numbers.

    A node is named by ``conv_id``, the smallest of its conversations, and ``depth``, its number of turns.  Further columns are
    ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that begin with it), ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included) and ``saved_tokens``: words of the last turn that all conversations but one repeat, summed
    over the subtree.  The second table has ``conv_id`` and ``depth`` of the node and ``member``, the conversation.
    Without conversations both are empty.
    """
    steps = stored(turn_keys(turns, conversations), "conversation-steps")
    last = steps.groupBy("conv_id").agg(F.max_by(F.struct(*KEY, "depth"), "depth").alias("end")).select("conv_id", "end.*")
    last = stored(last, "conversation-ends")
    # Equal conversations are walked once, however many there are.
    different = stored(last.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")), "conversation-classes")
    walked = steps.join(different.select("conv_id", "copies"), "conv_id")
    # Stored, because Spark splits the many rows of a busy node only in a join of two plain tables.
    nodes = stored(walked.groupBy(*KEY).agg(F.min("conv_id").alias("owner"), F.sum("copies").alias("n_convs")), "conversation-counts")

    known = stored(steps.join(different.select("conv_id"), "conv_id").join(nodes, KEY).withColumn(
        "level", F.length(F.bin("n_convs"))).drop(*KEY), "conversation-nodes")
    along = W.partitionBy("conv_id").orderBy("depth")
    path = F.first(F.struct(F.col("owner").alias("conv_id"), "depth")).over(W.partitionBy("conv_id", "level").orderBy("depth"))
    ends = known.groupBy("conv_id").agg(F.max_by(F.struct(F.col("owner").alias("conv_id"), "depth"), "depth").alias("node"))
    known = known.withColumns({"parent_conv_id": F.lag("owner").over(along), "path": path})
    paths_met = known.select("conv_id", "level", "path").distinct()
    nodes = known.where("conv_id = owner").drop("owner")

    above = [F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("long")),
        "leaves": F.col("n_children").isNull().cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("words")}), "conversation-nodes")

    sums = [F.sum(name).alias(name) for name in ("leaves", "saved")]
    of_path = nodes.groupBy("path", "level").agg(*sums)
    upwards = of_path.select(F.col("path.conv_id").alias("conv_id"), F.col("level").alias("from"), "leaves", "saved").join(
        paths_met, "conv_id").where("level >= from").groupBy("path").agg(*sums)
    tops = nodes.where(F.col("path") == F.struct(*NODE)).where("depth > 0").select("path", *above)
    below = upwards.join(tops, "path").groupBy(*NODE).agg(F.sum("leaves").alias("leaves_below"), F.sum("saved").alias("saved_below"))
    rest = W.partitionBy("path").orderBy(F.desc("depth")).rowsBetween(W.unboundedPreceding, W.currentRow)
    total = lambda name: F.sum(F.col(name) + F.coalesce(f"{name}_below", F.lit(0))).over(rest)
    tree = nodes.join(below, NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", "n_children", total("leaves").alias("n_leaves"), total("saved").alias("saved_tokens"))
    ends = last.select(*KEY, F.col("conv_id").alias("member")).join(different.join(ends, "conv_id").select(*KEY, "node"), KEY).select("node.*", "member")
    return tree, ends


def member_digests(ends: DataFrame, block: int = 10_000) -> DataFrame:
    """``(conv_id, depth, ends_sha256)``: SHA-256 of the members that end at each node, in order and joined by commas.

    Members whose ids fall into the same ``block`` of numbers are sorted and joined first, by as many tasks as there are.  The digest of a node
    then reads one text per block, in order, and never holds them together.
    """
    blocks = ends.groupBy(*NODE, F.floor(F.col("member") / block).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("members"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for conv_id, depth, members in zip(batch["conv_id"], batch["depth"], batch["members"]):
                if (conv_id, depth) == node:
                    state.update(b"," + members.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv_id, depth), hashlib.sha256(members.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInPandas(digest, "conv_id long, depth int, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the conversation tree with a digest of the conversations that end at each."""
    tree, ends = conversation_tree(turns, conversations)
    digests = member_digests(ends)
    return tree.join(digests, NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
