"""Near-duplicate groups of made-up families of texts, against a comparison of all pairs."""

import random

import pytest

from linkpulse.llm.near_duplicates import near_duplicate_groups


def plain_groups(docs, size, percent):
    sets = {}
    for doc_id, text in docs:
        words = text.lower().split()
        sets[doc_id] = {tuple(words[k:k + size]) for k in range(max(len(words) - size, 0) + 1)} if words else set()
    group = {d: d for d in sets}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {d: (len(sets[d]), top(d)) for d in sets}


@pytest.mark.parametrize("seed", range(2))
def test_families_of_texts_equal_all_pairs(spark, seed):
    # Families share passages with each other; members differ by a few words, so that many pairs lie near the limit.
    draw = random.Random(seed)
    passages = [" ".join(f"p{k}.{i}" for i in range(draw.randrange(20, 60))) for k in range(4)]
    docs = []
    for family in range(25):
        words = " ".join([f"f{family}.{i}" for i in range(draw.randrange(5, 80))] + draw.sample(passages, draw.randrange(4))).split()
        for _ in range(draw.randrange(1, 9)):
            copy = list(words)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = draw.choice(["new", "word", "Here"])
            docs.append((len(docs), " ".join(copy)))
    got = near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"), shingle=4, percent=85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == plain_groups(docs, 4, 85)
