"""Find benchmark text inside documents with one Aho-Corasick pass over their words.

Both sides are lower-cased (A-Z) and cut into runs of digits, letters a-z and
non-ASCII characters.  What counts are runs of ``window`` words of a benchmark item; an
item with fewer words counts as a whole.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.storage import stored

LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
#: Maps UTF-8 text to lower case with a space for every separator; offsets stay the same.
NORMAL = bytes(c if c in LETTERS else 0x20 for c in bytes(range(256)).lower())

FOUND = "n_words long, ranges array<struct<first:int,last:int,start:int,end:int>>, items array<string>"


class Matcher:
    """Finds runs of ``window`` words of some benchmark items with a single automaton.

    Its patterns are the items cut into pieces of half a window, one after the other: every window holds a whole
    piece.  Where a piece occurs, the text is compared with the item to both sides.  The automaton thus has about one state per
    word of the benchmark, not one per word of every window.
    """

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        self.window, self.items = window, []
        owners: dict[bytes, list[str]] = {}
        for item, text in items:
            owners.setdefault(b" ".join(normal_words(text)), []).append(item)
        pieces: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for text, names in owners.items():
            words = array("i", [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.split()])
            length = (window + 1) // 2 if len(words) >= window else len(words)
            for at in range(0, len(words) - length + 1, length) if words else []:
                pieces.setdefault(tuple(words[at:at + length]), []).append((len(self.items), at))
            self.items.append((words, names))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[dict], list[str]]:
        """Number of words, matched ranges (word numbers and character offsets) and items of a text."""
        words = normal_words(text)
        if not words or not self.numbers:
            return len(words), [], []
        number = self.numbers.get
        words = tuple([number(w, 0) for w in words])
        compared, found, items = {}, [], set()  # how far the text was compared with an item at one alignment
        for last, (length, places) in self.automaton.iter(words):
            for item, at in places:
                alignment = item, last - at
                if compared.get(alignment, -1) >= last:
                    continue
                of_item, names = self.items[item]
                first, end, shift = last - length + 1, last + 1, at + length - 1 - last
                while end < len(words) and end + shift < len(of_item) and words[end] == of_item[end + shift]:
                    end += 1
                while first > 0 and first + shift > 0 and words[first - 1] == of_item[first - 1 + shift]:
                    first -= 1
                compared[alignment] = end - 1
                if end - first >= min(self.window, len(of_item)):
                    found.append((first, end - 1))
                    items.update(names)
        ranges: list[tuple[int, int]] = []
        for first, last in sorted(found):
            if ranges and ranges[-1][1] >= first - 1:
                first, last = ranges[-1][0], max(last, ranges.pop()[1])
            ranges.append((first, last))
        return len(words), with_offsets(text, ranges), sorted(items)


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


def with_offsets(text: str, ranges: list[tuple[int, int]]) -> list[dict]:
    """Add the character offsets in the original text to ranges of word numbers."""
    if not ranges:
        return []
    data = text.encode("utf-8", "replace")
    spans = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(NORMAL))]
    edges = [edge for first, last in ranges for edge in (spans[first][0], spans[last][1])]
    chars = list(accumulate(len(data[a:b].decode()) for a, b in zip([0, *edges], edges)))
    return [{"first": first, "last": last, "start": start, "end": end}
            for (first, last), start, end in zip(ranges, chars[::2], chars[1::2])]


def find_matches(items: list[tuple[str, str]], window: int, text: Column) -> Column:
    """Column of what one set of items matches in ``text``."""

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(items, window)
        for texts in batches:
            yield pd.DataFrame([matcher.find(text) for text in texts], columns=["n_words", "ranges", "items"])

    return search(text)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20,
                       max_items_bytes: int = 50_000_000) -> DataFrame:
    """Add what of ``benchmark`` (``item_id``, ``text``) occurs in the ``text`` of each document.

    New columns: ``n_words``; ``n_hit``, the words inside any match; ``spans``, the
    matched ranges as character offsets ``start`` and ``end`` (exclusive) in the original text;
    ``items``, the ids of matched items as sorted strings; and ``contaminated``, true where
    at least one in ``words_per_hit`` words is hit.  Columns of these names are replaced.

    A null or wordless text has no words and no match; a null or wordless item matches
    nothing; an item without id is listed as an empty string.  Repeated items and rows are kept as
    they are, however long.  A Python worker holds up to ``max_items_bytes`` of benchmark text and its automaton, about 40 bytes for
    each of text; a larger benchmark is matched in several passes, with the same result.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + total // max_items_bytes
    found = []
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        found.append(f"_found_{k}")
        docs = docs.withColumn(found[-1], find_matches([tuple(r) for r in part.collect()], window, F.col("text")))
        docs = stored(docs, "decontamination") if k + 1 < passes else docs
    ranges = F.flatten(F.array(*[f"{c}.ranges" for c in found]))
    hit_words = F.array_distinct(F.flatten(F.transform(ranges, lambda r: F.sequence(r["first"], r["last"]))))
    n_words, n_hit = F.col(f"{found[0]}.n_words"), F.size(hit_words).cast("long")
    return docs.withColumns({
        "n_words": n_words,
        "n_hit": n_hit,
        "spans": F.transform(ranges, lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))),
        "items": F.array_sort(F.array_distinct(F.flatten(F.array(*[f"{c}.items" for c in found])))),
        "contaminated": (n_hit > 0) & (n_hit * words_per_hit >= n_words),
    }).drop(*found)
