"""Text quality from a sparse ensemble of rules over text statistics.

Shallow decision trees propose rules ("many symbols and few different words"), a lasso
logistic regression weighs them and drops most, and the rest becomes one Spark column expression,
so scoring a corpus runs no Python and joins nothing.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.storage import stored

#: One condition on a statistic: its name, whether it must lie above the threshold, the threshold.
Condition = tuple[str, bool, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all are 0 for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    length = F.length(text)
    return {
        "log_words": F.log1p(F.size(words)),
        "different_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "word_length": share(length, F.size(words)),
        "upper_case": share(count(r"\p{Lu}"), length),
        "symbols": share(count(r"[^\p{L}\p{N}\s.,;:!?'\"()-]"), length),
        "marks": share(count(r"[.,;:!?]"), length),
        "digits": share(count(r"\p{N}"), length),
        "line_ends": share(count(r"\n"), F.size(words)),
    }


def tree_rules(description: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """Every path from a root to a node, as a rule, from the text form of a tree ensemble."""
    rules: set[tuple[Condition, ...]] = set()
    path: list[tuple[int, Condition]] = []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, (names[int(found[2])], found[3] == ">", float(found[4])))]
            rules.add(tuple(sorted({condition for _, condition in path})))
    return sorted(rules)


def holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(and_, [F.col(name) > at if above else F.col(name) <= at for name, above, at in rule]).cast("double")


def fit_rules(sample: DataFrame, names: list[str], trees: int, penalty: float) -> tuple[float, dict[tuple[Condition, ...], float]]:
    """Intercept and weights of the rules that the lasso keeps, from statistics and ``label`` (0 or 1)."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=3, featureSubsetStrategy="onethird", subsamplingRate=0.7, seed=7)
    rules = tree_rules(forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(sample)).toDebugString, names)
    if not rules:
        mean = sample.agg(F.avg("label")).first()[0]
        return math.log((mean + 1e-3) / (1 - mean + 1e-3)), {}
    columns = [f"rule_{i}" for i in range(len(rules))]
    fired = sample.select("label", *[holds(rule).alias(c) for rule, c in zip(rules, columns)])
    fired = VectorAssembler(inputCols=columns, outputCol="features").transform(fired).select("label", "features").coalesce(4).cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(fired)
    fired.unpersist()
    return float(lasso.intercept), {rule: float(w) for rule, w in zip(rules, lasso.coefficients) if w}


def score_quality(docs: DataFrame, labelled: DataFrame, max_labelled: int = 20_000, trees: int = 20,
                  penalty: float = 1e-3) -> DataFrame:
    """Add ``score`` (0 to 1, higher: good quality likelier) to every document.

    ``docs`` needs ``doc_id`` and ``text``; ``labelled`` holds ``doc_id`` and ``quality`` (0 or 1)
    of the documents to learn from, of which at most ``max_labelled``, chosen by a hash of their id, are used.

    Null and empty texts are scored by the statistics of an empty text.  Rows with a null label are not learned
    from; without labelled documents every score is 0.5.  Repeated rows and additional columns are kept;
    an existing column ``score`` is replaced.
    """
    chosen = labelled.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label")).distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    statistics = text_statistics(F.col("text"))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = stored(sample.select("label", F.struct(*[c.alias(n) for n, c in statistics.items()]).alias("s")).select("label", "s.*"), "quality-sample")
    intercept, rules = fit_rules(sample, list(statistics), trees, penalty) if not sample.isEmpty() else (0.0, {})
    weighted = sum((weight * holds(rule) for rule, weight in rules.items()), F.lit(intercept))
    measured = docs.select(F.struct("*").alias("row"), *[c.alias(n) for n, c in statistics.items()])
    return measured.select("row", (1 / (1 + F.exp(-weighted))).alias("value")).select("row.*", "value").drop("score").withColumnRenamed("value", "score")
