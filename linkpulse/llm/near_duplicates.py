"""Group documents whose word shingles overlap: an exact Jaccard join with prefix filtering.

A document is the set of its runs of ``shingle`` words.  Sorted from rare to
frequent, two sets that are similar enough share a member among their first few
(the prefix), so only documents that share a prefix member are ever compared.
Length, position and a summary of the members rule out most of those without reading the sets;
the rest are compared in full, once per pair.

Groups of thousands of copies do not cost all their pairs.  Equal sets are one
class from the start.  For each prefix member, documents are first compared with a
few leaders only; then only pairs that still lie in different groups are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from linkpulse.llm.components import connected_components
from linkpulse.llm.storage import stored

#: Shingles are counted in this many bins; the count of its bin says how frequent a shingle is.
BINS_BITS = 20
BIN_ROWS = 64
#: For each round of comparisons with leaders, in how many orders these are chosen.  A few leaders settle most
#: groups with few pairs; after that nearly every shingle has a leader of its own.
LEADERS = (1, 64, 4096)
#: Bits of the parity summary of a set.
PARITY_BITS = 256
#: Rows of one shingle that a task takes at once.
MOST_ROWS = 50_000


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(runs)]
    return np.unique(runs)


def bins(members: np.ndarray) -> np.ndarray:
    return (members >> np.uint64(64 - BINS_BITS)).astype(np.int64)


def parity(members: np.ndarray) -> np.ndarray:
    """For each bin of the hash range, whether it holds an odd number of members, as packed bits.

    Every bit in which two summaries differ stands for at least one member that the sets do not share.
    """
    odd = np.bincount((members >> np.uint64(56)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_classes(docs: DataFrame, size: int) -> DataFrame:
    """One row per document (``doc_id``, ``n_shingles``, ``content``) and rows with the counts of shingles by bin."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << BINS_BITS, np.int32)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                members = shingles(text, size)
                np.add.at(counts, bins(members), 1)
                content = pd.util.hash_array(members, categorize=False).sum(dtype=np.uint64).astype(np.int64)
                rows.append((doc_id, len(members), int(members.sum(dtype=np.uint64).astype(np.int64)), int(content), None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content_1", "content_2", "bin_row", "counts"])
        if counts.any():
            yield pd.DataFrame({"doc_id": None, "n_shingles": None, "content_1": None, "content_2": None,
                                "bin_row": range(BIN_ROWS), "counts": list(counts.reshape(BIN_ROWS, -1))})

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_shingles long, content_1 long, content_2 long, bin_row int, counts array<int>")


def bin_counts(scanned: DataFrame) -> np.ndarray:
    """Shingle counts over all documents by bin: a fixed number of values."""
    summed = (scanned.where("bin_row is not null").select("bin_row", F.posexplode("counts").alias("at", "n"))
              .groupBy("bin_row", "at").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    counts = np.zeros(1 << BINS_BITS, np.int64)
    counts[summed["bin_row"] * ((1 << BINS_BITS) // BIN_ROWS) + summed["at"]] = summed["n"]
    return counts


def prefixes(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """``(doc_id, n, parity, prefix, salts)``; ``prefix`` lists rare members with the number of salts of each."""
    frequency = docs.sparkSession.sparkContext.broadcast(counts)
    usual = 2 * int(counts.mean()) + 1

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                members = shingles(text, size)
                if len(members):
                    often = frequency.value[bins(members)]
                    first = np.lexsort((members, often))[:len(members) - (percent * len(members) + 99) // 100 + 1]
                    salts = 1 + np.maximum(often[first] - usual, 0) // MOST_ROWS
                    rows.append((doc_id, len(members), parity(members), members[first].view(np.int64), salts))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "parity", "prefix", "salts"])

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n long, parity array<long>, prefix array<long>, salts array<long>")


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Length and positional filter for two documents that share a prefix member.

    The overlap is at most the members that both sets have before the shared one, itself, and what both have after it.
    """
    n_a, n_b, at_a, at_b = (F.col(f"{side}.{name}") for name in ("n", "at") for side in (a, b))
    overlap = F.least(at_a, at_b) + F.least(n_a - at_a, n_b - at_b)
    return ((100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
            & ((100 + percent) * overlap >= percent * (n_a + n_b)))


def few_apart(a: str, b: str, percent: int) -> Column:
    """Suffix filter: the parity summaries must not show more members without a partner than similar sets have."""
    apart = sum((F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def similar_pairs(pairs: DataFrame, summaries: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough.

    Texts travel instead of sets: they are shorter, and only those of promising pairs are read.
    """
    one, two = (summaries.select(F.col("doc_id").alias(side), F.struct("n", "parity").alias(f"of_{side}")) for side in ("a", "b"))
    pairs = stored(pairs.join(one, "a").join(two, "b").where(few_apart("of_a", "of_b", percent)).select("a", "b"), "near-duplicate-pairs")
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near-duplicate-ids")

    @F.pandas_udf("boolean")
    def similar(texts_a: pd.Series, texts_b: pd.Series) -> pd.Series:
        members = lru_cache(maxsize=8)(lambda text: shingles(text, size))  # a leader's pairs follow each other
        verdicts = []
        for a, b in zip(map(members, texts_a), map(members, texts_b)):
            common = len(np.intersect1d(a, b, assume_unique=True))
            verdicts.append((100 + percent) * common >= percent * (len(a) + len(b)))
        return pd.Series(verdicts, dtype=bool)

    texts = stored(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi"), "near-duplicate-texts")
    one, two = (texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"of_{side}")) for side in ("a", "b"))
    return pairs.join(one, "a").join(two, "b").where(similar("of_a", "of_b")).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each document.

    Two documents are linked when their sets of ``shingle``-word runs share at least ``percent`` percent
    of their union.  ``component_id`` is the smallest id that can be reached over links.  Words are
    cut at ASCII white space, with A-Z in lower case.  A text with fewer words is one run; a null or
    empty text has no runs and is linked with nothing.  ``doc_id`` must be a whole number; rows that
    repeat an id with the same text are one group like any other copies.
    """
    scanned = stored(shingle_classes(docs, shingle), "near-duplicate-scan")
    documents = scanned.where("bin_row is null").drop("bin_row", "counts")
    content = ["n_shingles", "content_1", "content_2"]
    classes = stored(documents.where("n_shingles > 0").groupBy(*content).agg(F.min("doc_id").alias("leader")), "near-duplicate-classes")

    first = stored(prefixes(docs, bin_counts(scanned), shingle, percent).join(
        classes.select(F.col("leader").alias("doc_id")), "doc_id", "left_semi"), "near-duplicate-prefixes")
    summaries = first.select("doc_id", "n", "parity")
    members = first.select("doc_id", "n", F.posexplode(F.arrays_zip("prefix", "salts")).alias("at", "m")).select(
        F.col("m.prefix").alias("member"), F.col("m.salts").alias("salts"), "doc_id", "n", "at", F.col("doc_id").alias("component"))
    row_names = ["doc_id", "n", "at"]
    row = F.struct(*row_names)

    def pair(a: str, b: str) -> list[Column]:
        return [F.least(f"{a}.doc_id", f"{b}.doc_id").alias("a"), F.greatest(f"{a}.doc_id", f"{b}.doc_id").alias("b")]

    links = met = None
    for leaders in LEADERS:
        turn = F.xxhash64("doc_id", F.pmod("member", F.lit(leaders))) if leaders > 1 else F.col("doc_id")
        order = W.partitionBy("member", F.pmod("doc_id", "salts")).orderBy(turn, "doc_id")
        led = members.withColumns({"leader": F.first(F.struct(*row_names, "component")).over(order.rowsBetween(W.unboundedPreceding, W.currentRow)),
                                   "next": F.lead("doc_id").over(order)})
        led = led.where("salts > 1 or next is not null or leader.doc_id <> doc_id").drop("next")
        led = stored(led, "near-duplicate-members")
        pairs = led.where("leader.component <> component").select(row.alias("d"), F.col("leader").alias("l")).where(
            may_be_similar("l", "d", percent)).select(*pair("l", "d")).distinct()
        pairs = stored(pairs.join(met, ["a", "b"], "left_anti") if met else pairs, "near-duplicate-pairs")
        found = stored(similar_pairs(pairs, summaries, docs, shingle, percent), "near-duplicate-links")
        met, links = (met.union(pairs), links.union(found)) if met else (pairs, found)
        groups = connected_components(links)
        members = led.drop("component", "leader").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
            "member", "salts", *row_names, F.coalesce("component", "doc_id").alias("component"))
        members = stored(members, "near-duplicate-members")
        # Where only two documents share a member, one was the other's leader, and the pair is settled.
        undecided = members.groupBy("member").agg(
            F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("rows"), F.max("salts").alias("salts"))
        undecided = undecided.where("lo < hi and (rows > 2 or salts > 1)").select("member")
        members = stored(members.join(undecided, "member", "left_semi"), "near-duplicate-members")

    # Documents with a passage in common share many members; they are paired at the first of each run of shared ones.
    before = F.lag("member").over(W.partitionBy("doc_id").orderBy("at"))
    members = members.withColumn("before", before).join(summaries.select("doc_id", "parity"), "doc_id")
    members = members.select("member", "component", "before", F.struct(*row_names, "parity").alias("d"))
    one, two = (members.select("member", F.col("d").alias(d), F.col("component").alias(c), F.col("before").alias(b))
                for d, c, b in (("one", "c1", "b1"), ("two", "c2", "b2")))
    missed = one.join(two, "member").where("c1 < c2 and (b1 is null or b2 is null or b1 <> b2)").where(
        may_be_similar("one", "two", percent) & few_apart("one", "two", percent)).select(*pair("one", "two")).distinct()
    missed = stored(missed.join(met, ["a", "b"], "left_anti"), "near-duplicate-pairs")
    more = similar_pairs(missed, summaries, docs, shingle, percent)
    groups = connected_components(links.union(more)).withColumnRenamed("id", "leader")

    named = stored(classes.join(groups, "leader", "left").select(*content, F.coalesce("component", "leader").alias("component_id")), "near-duplicate-classes")
    return documents.join(named, content, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
