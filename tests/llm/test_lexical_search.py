"""Lexical search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

from linkpulse.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, top):
    found = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    total = sum(sum(c.values()) for _, c in found)
    count = sum(bool(c) for _, c in found)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in found:
            size = 25 + 75 * sum(c.values()) * count // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in d for _, d in found) + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t in terms(text) if t in c)
            scores.append((-score, doc_id))
        rows += [(item_id, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scores)[:top]) if s]
    return sorted(rows, key=str)


def check(spark, docs, items, **options):
    got = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                           spark.createDataFrame(items, "item_id string, text string"), **options)
    assert sorted(map(tuple, got.collect()), key=str) == plain_search(docs, items, options.get("top", 10))


def test_ranks_equal_plain_scores(spark):
    draw = random.Random(4)
    words = ["Alpha", "beta", "BETA", "γάμμα", "x1", "naïve", "é", " ", "\u0085", "-", "beta.beta", "rare", "\t"]
    docs = [(k, " ".join(draw.choices(words, k=draw.randrange(30)))) for k in range(400)]
    docs += [(900, None), (901, ""), (902, "..."), (903, "beta " * 60_000), (904, "rare"), (905, "rare")]
    items = [(f"i{k}", " ".join(draw.choices(words, k=6))) for k in range(20)] + [("none", None), ("empty", "--"), ("absent", "zebra"), (None, "rare x1")]
    check(spark, docs, items)
    check(spark, docs, items, top=3, most_item_bytes=100)  # the items in several blocks


def test_empty_tables_and_repeated_items(spark):
    docs = [(1, "one two"), (2, "two")]
    check(spark, [], [("a", "one")])
    check(spark, docs, [])
    item = spark.createDataFrame([("a", "one")] * 3 + [("a", "two")], "item_id string, text string")
    got = search_documents(spark.createDataFrame(docs, "doc_id long, text string"), item)
    assert sorted(map(tuple, got.collect())) == [(*row[:2], *row[2:]) for row in plain_search(docs, [("a", "one two")], 10)]
