"""Toxicity scores from two character-level Kneser-Ney language models.

One model is trained on toxic documents, one on ordinary ones.  Both look at
the characters of single words, so an inflected or newly coined insult is
recognised by its stem.  Where a class has seen too little, both models fall
back to the same lower-order model, whose Kneser-Ney continuation counts (in how
many different words does a character sequence occur?) come from every document
of the corpus: wording that is merely rare gets the same probability from both
sides and cancels out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.storage import stored

ORDER = 5
DISCOUNT = 0.75
#: Words added to a document's length, so that two or three odd words do not decide a short text.
LENGTH_PRIOR = 10
#: Share of a toxic document's words that its toxic model explains; the ordinary model explains the rest.
TOXIC_SHARE = 0.02
WORD = re.compile(r"[^\W\d_]+")


def sequences(word: str, order: int) -> list[str]:
    """Character sequences of ``order`` characters that end at each character of the word.

    >>> sequences("ab", 3)
    ['^^a', '^ab', 'ab$']
    """
    padded = "^" * (order - 1) + word + "$"
    return [padded[i:i + order] for i in range(len(word) + 1)]


def word_counts(texts: DataFrame, most_words: int = 300_000) -> DataFrame:
    """``(word, n)`` over the column ``text``, counted within each task before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(WORD.findall(text.lower()))
                if len(seen) > most_words:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    counted = texts.select("text").where("text is not null").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def sequence_counts(words: DataFrame, orders: range, distinct_words: bool) -> DataFrame:
    """``(seq, n)``: occurrences of each character sequence, or the number of different words with it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for word, n in zip(batch["word"], batch["n"]):
                for order in orders:
                    for seq in sequences(word, order):
                        seen[seq] += 1 if distinct_words else n
            if seen:
                yield pd.DataFrame({"seq": list(seen), "n": list(seen.values())})

    return words.mapInPandas(count, "seq string, n long").groupBy("seq").agg(F.sum("n").alias("n"))


def with_contexts(counts: DataFrame) -> DataFrame:
    """``(context, seq, n, kinds)``: each sequence with its count and, marked as ``context``, each
    sequence without its last character, with the sum and the number of the counts that it begins."""
    entry = lambda context, seq: F.struct(F.lit(context).alias("context"), seq.alias("seq"))
    begin = F.substring("seq", F.lit(1), F.char_length("seq") - 1)
    both = counts.select(F.explode(F.array(entry(False, F.col("seq")), entry(True, begin))).alias("entry"), "n")
    return both.select("entry.*", "n").groupBy("context", "seq").agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))


def backoff_entries(seen: DataFrame) -> DataFrame:
    """``(context, seq)`` of all shorter sequences and contexts that the estimates of ``seen`` fall back to."""
    entries = [F.struct(F.lit(context).alias("context"), F.substring("seq", start, ORDER + 1 - start - context).alias("seq"))
               for start in range(2, ORDER + 1) for context in (False, True)]
    return seen.select(F.explode(F.array(*entries)).alias("entry")).select("entry.*").distinct()


class Smoothed:
    """Interpolated Kneser-Ney estimate from rows of ``with_contexts``; ``lower`` gives the next shorter order."""

    def __init__(self, entries: DataFrame, lower) -> None:
        rows = entries.select("context", "seq", "n", "kinds").toArrow()
        self.counts, self.total, self.kinds, self.lower = {}, {}, {}, lower
        for context, seq, n, kinds in zip(*(column.to_pylist() for column in rows.columns)):
            if context:
                self.total[seq], self.kinds[seq] = n, kinds
            else:
                self.counts[seq] = n

    def backoff(self, context: str) -> float:
        """Probability mass that the context leaves to the lower order."""
        return DISCOUNT * self.kinds[context] / self.total[context] if context in self.total else 1.0

    def __call__(self, seq: str) -> float:
        below = self.backoff(seq[:-1]) * self.lower(seq[1:])
        return max(self.counts.get(seq, 0) - DISCOUNT, 0) / self.total.get(seq[:-1], 1) + below


def log_ratios(toxic: DataFrame, ordinary: DataFrame, shared: DataFrame) -> tuple[dict, dict]:
    """Log-likelihood ratio of each sequence seen in a class, and of unseen ones by their context.

    Of the ``shared`` counts only those come to the driver that the sequences of the classes fall back to.
    """
    used = with_contexts(shared).join(backoff_entries(toxic.union(ordinary)), ["context", "seq"], "left_semi")
    lower = Smoothed(used, None)
    lower.lower = lambda seq: lower(seq) if seq else 1e-4
    bad, good = Smoothed(with_contexts(toxic), lower), Smoothed(with_contexts(ordinary), lower)
    seen = {seq: math.log(bad(seq) / good(seq)) for seq in bad.counts.keys() | good.counts.keys()}
    unseen = {c: math.log(bad.backoff(c) / good.backoff(c)) for c in bad.total.keys() | good.total.keys()}
    return seen, unseen


class WordRatios(dict):
    """Log-likelihood ratio of whole words between a toxic and an ordinary document.

    Most words of a toxic document are ordinary, so its likelihood mixes both models; that
    leaves the few telling words at full weight and quiets the noise of all others.
    Ratios are worked out once per word and forgotten when they get too many.
    """

    def __init__(self, seen: dict[str, float], unseen: dict[str, float], most_words: int = 300_000) -> None:
        super().__init__()
        self.seen, self.unseen, self.most_words = seen, unseen, most_words

    def __missing__(self, word: str) -> float:
        if len(self) >= self.most_words:
            self.clear()
        ratio = sum(self.seen[seq] if seq in self.seen else self.unseen.get(seq[:-1], 0.0)
                    for seq in sequences(word, ORDER))
        self[word] = math.log1p(TOXIC_SHARE * math.expm1(min(ratio, 50.0)))
        return self[word]


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression (Newton's method)."""
    if len(set(y)) < 2:
        return 0.0, float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    scale = x.std() or 1.0
    design, beta = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - ridge * beta
        beta += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), slope)
    return beta[0] / scale, beta[1]


def score_toxicity(docs: DataFrame, labelled: DataFrame, max_labelled: int = 8_000) -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic likelier) to every document.

    ``docs`` needs ``doc_id`` and ``text``; ``labelled`` holds ``doc_id`` and
    ``toxic`` (0 or 1) of the documents to learn from.  Of each class at most
    ``max_labelled`` labelled documents, chosen by a hash of their id, train and
    calibrate the class models.  The shared backoff counts cover all documents.

    Null and empty texts count as texts without words; they get the score of a text
    that speaks for neither class.  Rows with a null label are not learned from.
    Without labelled documents every score is 0.5.  Repeated rows and additional
    columns are kept; an existing column ``score`` is replaced.
    """
    spark = docs.sparkSession
    pick = F.xxhash64("doc_id")
    sample = [labelled.where(F.col("toxic") == toxic).select("doc_id", "toxic").distinct()
              .orderBy(pick, "doc_id").limit(max_labelled) for toxic in (0, 1)]
    training = stored(docs.select("doc_id", "text").join(F.broadcast(sample[0].union(sample[1])), "doc_id"),
                      "toxicity-training")
    learn, calibrate = training.where(pick % 4 != 0), training.where(pick % 4 == 0)
    shared = sequence_counts(word_counts(docs), range(1, ORDER), True)
    toxic, ordinary = (
        stored(sequence_counts(word_counts(learn.where(F.col("toxic") == c)), range(ORDER, ORDER + 1), False),
               "toxicity-sequences") for c in (1, 0))
    model = spark.sparkContext.broadcast(log_ratios(toxic, ordinary, shared))

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ratios = WordRatios(*model.value)
        for texts in batches:
            found = []
            for text in texts:
                words = WORD.findall(text.lower()) if text else []
                found.append(sum(map(ratios.__getitem__, words)) / (len(words) + LENGTH_PRIOR))
            yield pd.Series(found, dtype="float64")

    known = calibrate.select("toxic", evidence("text").alias("x")).toPandas()
    slope, intercept = logistic_fit(known["x"].to_numpy(float), known["toxic"].to_numpy(float)) if len(known) else (0.0, 0.0)
    return docs.withColumn("score", 1 / (1 + F.exp(-(evidence("text") * slope + intercept))))
