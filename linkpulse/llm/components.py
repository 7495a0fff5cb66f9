"""Connected components of a link table, for any size and shape of group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (columns ``a``, ``b``); a component is named by its smallest id.

    In each round every id takes the smallest label among its neighbours and then the label
    of that label, so the number of rounds grows with the logarithm of the longest chain.  Labels are
    written between rounds.  Links with a null end are ignored; without links the result is empty.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
                                          F.struct("a", F.col("a").alias("b")), F.struct(F.col("b").alias("a"), "b"))).alias("e"))
    edges = stored(ends.select("e.*").distinct(), "component-edges")
    labels = stored(edges.groupBy("a").agg(F.min("b").alias("label")), "component-labels")
    while True:
        near = labels.select(F.col("a").alias("b"), F.col("label").alias("near"))
        lower = edges.join(near, "b").groupBy("a").agg(F.min("near").alias("lower"))
        lower = stored(lower, "component-labels")
        jump = lower.select(F.col("a").alias("lower"), F.col("lower").alias("label"))
        jumped = stored(lower.join(jump, "lower").select("a", "label"), "component-labels")
        changed = jumped.join(labels.withColumnRenamed("label", "before"), "a").where("label <> before")
        labels = jumped
        if changed.isEmpty():
            return labels.select(F.col("a").alias("id"), F.col("label").alias("component"))
