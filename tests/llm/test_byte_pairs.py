"""Byte-pair tokens against the tokenizers library, and back to the text."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkpulse.llm.byte_pairs import decode, encode, merge_pairs


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_library_and_decode_to_the_text(spark, vocabulary):
    draw = random.Random(7)
    pieces = [*"aeiou tTs'\n\t09!é漢", " the", "'ll", "ation", "<|endoftext|>", "<|end", " ", " ", "\U0001f600", "é",
              "࢏", "\x00", "   "]  # U+088F is a letter in some versions of Unicode only
    texts = ["".join(draw.choices(pieces, k=draw.randrange(80))) for _ in range(1500)]
    texts += [None, "", " ", "ab" * 20_000, "漢" * 9_000, "word " * 20_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = rows.withColumn("ids", encode(F.col("text"), vocabulary)).withColumn("back", decode(F.col("ids"), vocabulary))
    library = Tokenizer.from_file(vocabulary)
    for r in got.collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "")


def test_null_and_unknown_tokens_decode_to_nothing(spark, vocabulary):
    rows = spark.createDataFrame([(None,), ([],), ([64, 999_999, None, 65],)], "ids array<int>")
    assert [r[0] for r in rows.select(decode(F.col("ids"), vocabulary)).collect()] == ["", "", "ab"]


def test_leftmost_pair_of_lowest_rank_merges_first():
    ranks, merged = {(1, 1): 1, (1, 2): 0, (3, 3): 2}, [3, 4, 5]
    assert merge_pairs([1, 1, 1, 2], ranks, merged) == [4, 3]
    assert merge_pairs([1, 1, 1], ranks, merged) == [4, 1]
    assert merge_pairs([1, 2, 1, 2], ranks, merged) == [5]
    assert merge_pairs([], ranks, merged) == [] and merge_pairs([7], ranks, merged) == [7]
