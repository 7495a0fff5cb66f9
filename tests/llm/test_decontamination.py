"""Benchmark text in documents, against a plain search for every window."""

import random

import pytest

from linkpulse.llm.decontamination import Matcher, mark_contamination, normal_words


def plain_find(text, items, window):
    words, hit, found = normal_words(text), set(), set()
    for item, of_item in items:
        of_item = normal_words(of_item)
        length = min(window, len(of_item))
        windows = {tuple(of_item[k:k + length]) for k in range(len(of_item) - length + 1)} if of_item else set()
        for k in range(len(words) - length + 1):
            if tuple(words[k:k + length]) in windows:
                hit.update(range(k, k + length))
                found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("window", [1, 2, 5, 6])
def test_every_window_is_found(window):
    draw = random.Random(window)
    for _ in range(300):
        items = [(f"i{k}", " ".join(draw.choices("abc", k=draw.randrange(14)))) for k in range(5)]
        text = " ".join(draw.choices("abcd", k=draw.randrange(40)))
        words, ranges, found = Matcher(items, window).find(text)
        assert (words, sum(r["last"] - r["first"] + 1 for r in ranges), found) == plain_find(text, items, window)


def test_documents_equal_plain_search(spark, data_dir):
    docs, items = (spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet") for name in ("documents", "benchmark"))
    known = [(str(r[0]), r[1]) for r in items.select("item_id", "text").collect()]
    got = mark_contamination(docs, items).collect()
    assert any(r.n_hit for r in got)
    assert all((r.n_words, r.n_hit, r["items"]) == plain_find(r.text, known, 13) for r in got)
