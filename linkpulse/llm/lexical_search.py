"""Rank documents for search items with one automaton over all their terms.

An Aho-Corasick automaton holds every term of the items between two blanks, so it finds whole words only.  It
reads the texts themselves: no index of the documents is built or kept.  One scan counts how many
documents hold each term, a second one scores the documents.  Each task keeps the best documents of
every item, and those of all tasks are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.llm.decontamination import NORMAL, normal_words
from linkpulse.llm.storage import stored

#: Rows with counts over all documents stand beside those of the terms, under these numbers.
DOCUMENTS, LENGTHS = -1, -2
#: Term weights of that many pairs of a document and an item are added up at once.
MOST_PAIRS = 2_000_000


class TermCounter:
    """Counts the given terms in texts."""

    def __init__(self, terms: list[bytes]) -> None:
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.make_automaton()

    def __call__(self, text: str | None) -> tuple[int, Counter[int]]:
        """Number of all terms of the text, and how often it holds each of the given ones."""
        terms = (text or "").encode("utf-8", "replace").translate(NORMAL)
        text = f" {terms.decode('latin-1')} "  # one character per byte
        found = self.automaton.iter(text) if len(self.automaton) else []
        return len(terms.split()), Counter(map(itemgetter(1), found))


class Items:
    """The items' terms, and for each term the items that hold it and how often."""

    def __init__(self, texts: list[str]) -> None:
        found = [Counter(normal_words(text)) for text in texts]
        self.terms = sorted(set().union(*found))
        number = {term: k for k, term in enumerate(self.terms)}
        rows = sorted((number[term], item, times) for item, terms in enumerate(found) for term, times in terms.items())
        of_term, self.item, self.times = np.array(rows, np.int64).reshape(-1, 3).T
        self.start = np.searchsorted(of_term, np.arange(len(self.terms) + 1))
        self.count = len(texts)

    def spread(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """Table of rows and items that adds up each value for all items with its term, repeats included."""
        length = self.start[term + 1] - self.start[term]
        at = np.repeat(self.start[term] - np.cumsum(length) + length, length) + np.arange(length.sum())
        total = np.zeros(rows * self.count, np.int64)
        np.add.at(total, np.repeat(row * self.count, length) + self.item[at], np.repeat(value, length) * self.times[at])
        return total.reshape(rows, self.count)


def best(found: np.ndarray, top: int) -> np.ndarray:
    """Of rows (item, score, document) the ``top`` first of each item: highest score, then smallest document."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    first = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - first < top]


def term_documents(docs: DataFrame, items) -> dict[int, int]:
    """In how many documents each term occurs; under ``DOCUMENTS`` and ``LENGTHS``, all documents with terms and all their terms."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, seen = TermCounter(items.value.terms), Counter({DOCUMENTS: 0, LENGTHS: 0})
        for batch in batches:
            for text in batch["text"]:
                length, terms = counter(text)
                seen.update(terms.keys())
                seen[DOCUMENTS] += length > 0
                seen[LENGTHS] += length
        yield pd.DataFrame({"term": list(seen), "n": list(seen.values())})

    counted = docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in counted.collect()}


def best_documents(docs: DataFrame, items, top: int) -> DataFrame:
    """``(item, doc_id, score)`` of the best documents of each task, ``item`` being the item's number."""
    seen = term_documents(docs, items)
    documents, lengths = seen.get(DOCUMENTS, 0), seen.get(LENGTHS, 0)
    weights = docs.sparkSession.sparkContext.broadcast(np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * seen.get(k, 0) + 1))) for k in range(len(items.value.terms))], np.int64))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of, weight = items.value, weights.value
        counter, step = TermCounter(of.terms), max(1, MOST_PAIRS // max(len(of.item), of.count, 1))
        found, least = np.empty((0, 3), np.int64), np.ones(of.count, np.int64)
        for batch in batches:
            for at in range(0, len(batch), step):
                ids, counts, sizes = batch["doc_id"].to_numpy(np.int64)[at:at + step], [], []
                for text in batch["text"].iloc[at:at + step]:
                    length, terms = counter(text)
                    counts.append(terms)
                    sizes.append(25 + 75 * length * documents // max(lengths, 1))
                row = np.repeat(np.arange(len(ids)), [len(c) for c in counts])
                term = np.array([t for c in counts for t in c], np.int64)
                times = np.array([n for c in counts for n in c.values()], np.int64)
                value = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * np.array(sizes, np.int64)[row]))
                scores = of.spread(row, term, value, len(ids))
                doc, item = np.nonzero(scores >= least)
                found = best(np.concatenate([found, np.stack([item, scores[doc, item], ids[doc]], axis=1)]), top)
                items_full, first, kept = np.unique(found[:, 0], return_index=True, return_counts=True)
                full = kept == top
                least[items_full[full]] = found[(first + kept - 1)[full], 1]
        yield pd.DataFrame(found, columns=["item", "score", "doc_id"])[["item", "doc_id", "score"]]

    return docs.select("doc_id", "text").mapInPandas(search, "item long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10, most_item_bytes: int = 32_000_000) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best documents for each item, from rank 1.

    ``docs`` needs a whole number ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``.  Terms are runs of digits,
    letters and non-ASCII characters, with A-Z in lower case.  A term weighs more the fewer documents hold it; its repeats in a
    document count ever less, and less in long documents.  The score adds up the terms of the item, repeats included,
    in whole numbers.  Equal scores rank by ``doc_id``; documents without any of the item's terms are left out.

    Null and empty texts have no terms, on either side.  Repeated rows of ``items`` count once; the terms of different texts
    under one ``item_id``, null included, add up.  Repeated rows of ``docs`` are ranked as separate documents.  An empty
    table gives an empty result.  The terms of up to ``most_item_bytes`` of items are in memory at once;
    more items are searched for in several such blocks.
    """
    spark, id_type = docs.sparkSession, items.schema["item_id"].dataType
    items = stored(items.select("item_id", "text").where("text is not null").distinct(), "search-items")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // most_item_bytes
    found = []
    for block in range(blocks):
        texts: dict = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            texts.setdefault(item_id, []).append(text)
        names = spark.createDataFrame(list(enumerate(texts)), T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", id_type)]))
        shared = spark.sparkContext.broadcast(Items([" ".join(of_item) for of_item in texts.values()]))
        ranked = best_documents(docs, shared, top).withColumn("rank", F.row_number().over(W.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
        found.append(stored(ranked.where(F.col("rank") <= top).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "search-results"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
