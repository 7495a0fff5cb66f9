"""Every text operator on small made-up rows, odd ones included, against plain Python."""

import gzip
import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkpulse.llm import vector_links
from linkpulse.llm.boilerplate import drop_site_boilerplate
from linkpulse.llm.decontamination import mark_contamination
from linkpulse.llm.mixing import mix_sources
from linkpulse.llm.near_duplicates import near_duplicate_groups
from linkpulse.llm.quality import score_quality
from linkpulse.llm.sharding import shard_by_metadata
from linkpulse.llm.toxicity import score_toxicity
from linkpulse.llm.url_filters import filter_captures
from linkpulse.llm.vector_links import link_vectors
from linkpulse.llm.warc import archive_pages, read_archives

TEXT = " ".join(f"w{i}" for i in range(60))
ODD = [(100, None), (101, ""), (102, "one two"), (103, "x " * 50_000)]


@pytest.fixture()
def texts(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, text string")


def test_near_duplicates_follow_chains_and_keep_odd_texts_apart(texts):
    words = TEXT.split()
    chain = [(k, " ".join([f"new{k}"] * (k > 0) + words[k:])) for k in range(3)]
    rows = [*chain, (7, TEXT.upper()), (8, TEXT.replace("w", "v")), *ODD]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(texts(rows)).collect()}
    assert [got[i][1] for i in (0, 1, 2, 7, 8)] == [0, 0, 0, 0, 8]
    assert [got[i] for i in (100, 101, 102, 103)] == [(0, 100), (0, 101), (1, 102), (1, 103)]
    assert near_duplicate_groups(texts([])).count() == 0


def test_benchmark_text_is_found_at_its_place(spark, texts):
    item = " ".join(TEXT.split()[:15])
    items = spark.createDataFrame([(5, item), (6, "Tiny item!"), (7, None), (8, "...")], "item_id long, text string")
    rows = [(1, f"Été — {item.upper()}, end"), (2, "a tiny-item here"), (3, TEXT[60:]), *ODD]
    for limit in (1_000_000, 40):  # in one pass and in several
        got = {r.doc_id: r for r in mark_contamination(texts(rows), items, max_items_bytes=limit).collect()}
        assert (got[1].n_words, got[1].n_hit, got[1]["items"]) == (18, 15, ["5"])  # the dash is a word
        assert [rows[0][1][s.start:s.end] for s in got[1].spans][0].startswith("W0 W1")
        assert (got[2].n_hit, got[2].contaminated) == (2, True)
        assert not any(got[i].contaminated for i in (3, 100, 101, 102, 103))


def test_mix_meets_targets_and_is_repeatable(spark):
    rows = [(i, "big" if i % 3 else None if i % 2 else "small", i % 7) for i in range(3000)] + [(9000, "big", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_sources(docs, weights=(5, 2, 1), share=1.5, most=2)
    got = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"),
                                      F.max("copies").alias("most"), F.first("source_size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 7 and r.target <= 2 * r["size"] and r.most <= 2 for r in got)
    assert sum(r.target for r in got) == pytest.approx(1.5 * sum(r["size"] for r in got))
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(docs.repartition(5), (5, 2, 1), 1.5, 2).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = [(i, 10 + i % 5, None if i % 4 == 0 else 1.0 if i % 2 else float("nan"), "kept") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, length double, node string")
    got = shard_by_metadata(docs, {"length": F.col("length")}, target_bytes=sum(r[1] for r in rows) // 5 + 1).toPandas()
    shards = got.groupby("shard")
    assert len(got) == 2000 and set(got["node"]) == {"kept"} and len(shards) == 5
    assert shards["size"].sum().max() - shards["size"].sum().min() <= 60
    assert all(sorted(s) == list(range(len(s))) for _, s in shards["slot"])
    assert shard_by_metadata(docs.limit(0), {"length": F.col("length")}, 10).count() == 0


@pytest.mark.parametrize("score, label, odd_text", [(score_quality, "quality", "$$ %% ## &&"), (score_toxicity, "toxic", "you scrompling")])
def test_scores_tell_held_out_texts_apart(spark, texts, score, label, odd_text):
    rows = [(i, f"{TEXT[i % 40:]} {(odd_text + ' ') * 6 if i % 2 else 'and a calm end'}") for i in range(90)] + ODD
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(61, None)], f"doc_id long, {label} int")
    got = {r.doc_id: r.score for r in score(texts(rows), labels).collect()}
    assert len(got) == 94 and all(0 <= s <= 1 for s in got.values())
    assert min(got[i] for i in range(61, 90, 2)) > max(got[i] for i in range(60, 90, 2))
    assert {r.score for r in score(texts(rows), labels.limit(0)).collect()} == {0.5}


def test_toxicity_counts_every_sequence_of_a_large_alphabet(texts, spark):
    # Made-up text of random characters: over 400,000 different sequences, most of them seen once.
    draw = random.Random(1)
    drawn = [[draw.randrange(20_000) for _ in range(400)] for _ in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    scores = []
    for letter in (lambda k: chr(0x4E00 + k), lambda k: chr(0x4E00 + 19_999 - k)):  # which letters they are must not matter
        rows = [(i, " ".join("".join(map(letter, doc[k:k + 8])) for k in range(0, 400, 8))) for i, doc in enumerate(drawn)]
        scores.append({r.doc_id: r.score for r in score_toxicity(texts(rows), labels).collect()})
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_vectors_link_by_cosine(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [1.0, 0.5]), (4, [2.0, 0.1]), (5, [0.0, 0.0]), (6, None), (7, [float("nan"), 1.0]),
            (8, [None, 1.0]), (9, [-1.0, 0.0]), (10, [])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    # 3 is near 2 and its copy 4, not near 1.
    assert got == {1: (2, 1), 2: (3, 1), 3: (2, 1), 4: (3, 1)} | {i: (0, i) for i in range(5, 11)}


def test_vectors_in_many_split_cells_link_as_in_plain_numpy(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_ROWS", 10)
    monkeypatch.setattr(vector_links, "VISITOR_ROWS", 25)
    draw = np.random.default_rng(5)
    centers = draw.normal(size=(12, 6))
    vectors = np.vstack([centers[draw.integers(0, 12, 260) // (1 + (np.arange(260) % 3 == 0))] + draw.normal(scale=0.25, size=(260, 6)), centers[:3], centers[:3]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    smallest = np.arange(len(vectors))
    for _ in vectors:
        smallest = np.minimum(smallest, np.where(near, smallest, len(vectors)).min(axis=1))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(rows).collect()}
    assert got == {i: (near[i].sum(), smallest[i]) for i in range(len(vectors))}


@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_archives_give_back_every_page_from_any_ranges(spark, range_bytes):
    pages = [(1, "http://a/", "long " * 50), (2, None, "long " * 50), (3, "http://b/\n", None), (4, "u", "é\x1f\x8b\x08\r\n\r\n"), (5, "u", "é\x1f\x8b\x08\r\n\r\n")]
    files = archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.record_id: r for r in read_archives(files, range_bytes).collect()}
    assert len(got) == 5 and got["urn:page:2"].refers_to == "urn:page:1"
    for page, _, html in pages:
        data, record = (html or "").encode(), got[f"urn:page:{page}"]
        assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert record.record_type == ("revisit" if page == 2 else "response")


def test_archives_of_other_writers_are_read(spark, scratch):
    # A made-up crawl archive: a description of the crawl, a page, and a revisit that says little.
    http = "Content-Type: application/http; msgtype=response"
    records = [("warcinfo", "Content-Type: application/warc-fields", b"software: crawler\r\n"),
               ("response", f"WARC-Target-URI: http://a/\r\n{http}", b"HTTP/1.1 200 OK\r\n\r\npage"),
               ("revisit", f"WARC-Target-URI: http://a/\r\n{http}", b"HTTP/1.1 304 Not Modified\r\nServer: s\r\n\r\n")]
    data = b"".join(gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\n{more}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
                                  + block + b"\r\n\r\n") for kind, more, block in records)
    path = Path(scratch) / "crawl.warc.gz"
    path.write_bytes(data)
    files = spark.createDataFrame([(str(path), len(data))], "path string, bytes long")
    got = {r.record_type: (r.url, r.payload_bytes, r.payload and bytes(r.payload)) for r in read_archives(files).collect()}
    assert got == {"warcinfo": (None, 19, b"software: crawler\r\n"), "response": ("http://a/", 4, b"page"), "revisit": ("http://a/", None, None)}


def test_lines_that_a_site_repeats_are_dropped(spark):
    pages = [(i, f"http://A.example/{i}", f"<p>Menu</p><p>text {i}<br>é</p><script>x</script>" if i % 4 else f"text {i}") for i in range(20)]
    pages += [(50, None, "<p>Menu"), (51, "http://b.example/", "<p>Menu"), (52, "http://b.example/", None)]
    got = {r.page_id: (r["lines"], r.n_dropped) for r in drop_site_boilerplate(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == (["text 1"], 2) and got[4] == (["text 4"], 0)
    assert got[50] == got[51] == (["Menu"], 0) and got[52] == ([], 0)


def test_lines_repeated_on_small_sites_are_dropped(spark):
    pages = [(i, f"http://two.example/{i}", f"<p>text {i}</p><p>Footer</p>") for i in range(2)]
    pages += [(10 + i, f"http://fifteen.example/{i}", f"<p>text {i}</p>" + "<p>Advert</p>" * (i < 3) + "<p>Rare</p>" * (i == 5)) for i in range(15)]
    pages += [(30 + i, f"http://thirty.example/{i}", f"<p>text {i}</p>" + "<p>Now and then</p>" * (i < 3)) for i in range(30)]
    pages += [(70 + i, "http://again.example/", "<p>The only page</p>") for i in range(6)]
    got = {r.page_id: (r["lines"], r.n_dropped) for r in drop_site_boilerplate(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0] == (["text 0"], 1) and got[1] == (["text 1"], 1)
    assert got[10] == (["text 0"], 1) and got[15] == (["text 5", "Rare"], 0)
    assert got[30] == (["text 0", "Now and then"], 0)  # on a tenth of the pages, not more
    assert got[70] == got[75] == (["The only page"], 0)


def test_captures_meet_the_list_of_their_day(spark):
    changes = [("bad.example", 1, True), ("bad.example", 5, False), ("bad.example", 8, True), (None, 1, True), ("x.example", None, True)]
    at = F.timestamp_seconds("t")
    entries = spark.createDataFrame(changes, "domain string, t long, listed boolean").select("domain", at.alias("changed_at"), "listed")
    asked = [("http://www.BAD.example/p", t) for t in (0, 1, 4, 5, 9)] + [("http://notbad.example", 2), (None, 2), ("http://bad.example", None)]
    captures = spark.createDataFrame(asked, "url string, t long").withColumn("fetched_at", at)
    got = {(r.url, r.t): r.blocked_by for r in filter_captures(captures, entries).collect()}
    assert [got[k] for k in asked] == [None, "bad.example", "bad.example", None, "bad.example", None, None, None]


def test_untidy_urls_have_a_host(spark):
    hosts = {"http://bad.example/x|y": "bad.example", "http://bad.example/a b": "bad.example", "http://Bad.example?q={1}": "bad.example",
             "http://my_shop.bad.example/": "my_shop.bad.example", "http://bücher.bad.example/": "bücher.bad.example",
             "https://me:pw@bad.example:8080/": "bad.example", " //bad.example#@good.example": "bad.example",
             "http://bad.example\\@good.example": "bad.example", "http://[::1]:80/": "[::1]", "mailto:me@bad.example": None, "http:///x": None}
    captures = spark.createDataFrame([(url, f"<p>Footer</p><p>{url}</p>") for url in hosts], "url string, html string").withColumn(
        "fetched_at", F.timestamp_seconds(F.lit(5)))
    entries = spark.createDataFrame([("bad.example", True)], "domain string, listed boolean").withColumn("changed_at", F.timestamp_seconds(F.lit(1)))
    blocked = {r.url: r.blocked_by for r in filter_captures(captures, entries).collect()}
    assert blocked == {url: "bad.example" if host and host.endswith("bad.example") else None for url, host in hosts.items()}
    cleaned = {r.url: r for r in drop_site_boilerplate(captures).collect()}
    assert {url: r.host for url, r in cleaned.items()} == hosts
    assert all(r.n_dropped == (r.host == "bad.example") for r in cleaned.values())


def test_an_article_under_two_urls_keeps_its_text(spark):
    article = "<p>Once upon a time</p><p>there was a page.</p>"
    pages = [(f"http://small.example/{path}", article) for path in ("a", "a?print=1")] + [("http://small.example/b", "<p>Other</p>")]
    got = drop_site_boilerplate(spark.createDataFrame(pages, "url string, html string")).collect()
    assert all(r.n_dropped == 0 for r in got)
