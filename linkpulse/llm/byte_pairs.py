"""Encode texts as byte-pair tokens and decode them, with the merges of a given tokenizer file.

A text is cut into words, each word into bytes.  A segment tree over the neighbouring pairs of a
word holds the rank of each pair's merge; its root is the leftmost pair of lowest rank.
Merging it changes three pairs, and each change climbs one path of the tree, so a word of
n bytes takes n log n steps even if it is a whole text without white space.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The split pattern of byte-level vocabularies, for texts without ``unsure`` characters.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
NO_MERGE = 1 << 62
#: Children of a node of the segment tree; most words are short enough for a single node.
FAN = 16
#: A task remembers the tokens of this many words of at most so many characters.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1_000_000, 40


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself where it is printable."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def unsure(character: str) -> bool:
    """Whether Python's patterns may class the character otherwise than Unicode does, or versions of Unicode differ on it."""
    return "\x1c" <= character <= "\x1f" or unicodedata.category(character) in ("Nl", "No", "Cn")


def merge_pairs(symbols: Iterable[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge neighbours, leftmost pair of lowest rank first, until no pair has a rank.

    ``ranks`` gives the rank of a pair's merge, and ``merged`` the symbol that the merge of a rank makes.
    """
    symbols, get = list(symbols), ranks.get
    count = len(symbols)
    found = map(get, zip(symbols, symbols[1:]))
    leaves = [NO_MERGE if rank is None else rank << 32 | at for at, rank in enumerate(found)] + [NO_MERGE]
    tree = [leaves]
    while len(tree[-1]) > FAN:
        tree.append([min(tree[-1][k:k + FAN]) for k in range(0, len(tree[-1]), FAN)])
    root, steps = tree[-1], list(zip(tree, tree[1:]))
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    while (least := min(root)) != NO_MERGE:
        at = least & 0xFFFFFFFF
        right, left = after[at], before[at]
        end = after[at] = after[right]
        symbol = symbols[at] = merged[least >> 32]
        symbols[right], leaves[right], leaves[at] = -1, NO_MERGE, NO_MERGE
        if end < count:
            before[end] = at
            if (rank := get((symbol, symbols[end]))) is not None:
                leaves[at] = rank << 32 | at
        if left >= 0:
            rank = get((symbols[left], symbol))
            leaves[left] = NO_MERGE if rank is None else rank << 32 | left
        if steps:
            for node in (right, at, max(left, 0)):
                for lower, upper in steps:
                    node //= FAN
                    upper[node] = min(lower[node * FAN:node * FAN + FAN])
    return [s for s in symbols if s >= 0]


class BytePairs(dict):
    """The tokens of words under one tokenizer file, as bytes of 32-bit numbers, worked out when a word is first met."""

    def __init__(self, file: str) -> None:
        super().__init__()
        settings = json.loads(file)
        model, steps = settings["model"], settings["pre_tokenizer"] or {}
        plain = steps.get("type") == "ByteLevel" and steps.get("use_regex", True) and not steps.get("add_prefix_space")
        options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        if model["type"] != "BPE" or settings["normalizer"] or not plain or any(model.get(o) for o in options):
            raise ValueError("only byte-level BPE tokenizers without a normalizer, prefix space or model options are supported")
        special = settings["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in special):
            raise ValueError("added tokens that take white space or whole words are not supported")
        ids, letters = model["vocab"], byte_letters()
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.first = [ids[letters[b]] for b in range(256)]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.added = {t["content"]: t["id"] for t in special}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if special else None
        self.library_split = Tokenizer.from_str(file).pre_tokenizer.pre_tokenize_str
        byte = {letter: b for b, letter in letters.items()}
        self.pieces = {i: bytes(byte[c] for c in token) for token, i in ids.items()}
        self.pieces |= {i: content.encode() for content, i in self.added.items()}

    def tokens(self, word: str) -> bytes:
        return array("i", merge_pairs(map(self.first.__getitem__, word.encode()), self.ranks, self.merged)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if (word.isspace() or not word.isascii()) and any(map(unsure, set(word))):
            raise LookupError(word)
        tokens = self.tokens(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = tokens
        return tokens

    def encode(self, text: str) -> np.ndarray:
        found = []
        for part in self.split_added.split(text) if self.split_added else [text]:
            if part in self.added:
                found.append(np.int32(self.added[part]).tobytes())
                continue
            try:
                found.append(b"".join(map(self.__getitem__, WORDS.findall(part))))
            except LookupError:
                found += [self.tokens(part[start:end]) for _, (start, end) in self.library_split(part)]
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, tokens: list[int]) -> str:
        return b"".join([self.pieces.get(t, b"") for t in tokens]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_pairs(file: str) -> BytePairs:
    """The coder of a tokenizer file, kept with its words for the next task of the same Python worker."""
    return BytePairs(file)


def shared_file(spark: SparkSession, tokenizer: str):
    """The tokenizer file, sent to the executors; its size depends on the vocabulary alone."""
    with open(tokenizer, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of a text under a byte-level BPE ``tokenizer`` file (JSON), as ``array<int>``.

    Added tokens that are spelled out in the text become their own ids.  No tokens are put around the text, and nothing
    is cut off, however long it is.  A null or empty text has no tokens.
    """
    file = shared_file(SparkSession.active(), tokenizer)

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        coder = byte_pairs(file.value)
        found = [coder.encode(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    return tokens(text)


def decode(tokens: Column, tokenizer: str) -> Column:
    """The text that token ids stand for; unknown ids and null stand for nothing.

    Bytes that are no UTF-8, as tokens of a cut text may leave them, become replacement characters.
    """
    file = shared_file(SparkSession.active(), tokenizer)

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        coder, flat, ends = byte_pairs(file.value), lists.values.fill_null(-1).to_numpy(), lists.offsets.to_pylist()
        return pa.array([coder.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.string())

    return texts(tokens)
