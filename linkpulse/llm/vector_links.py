"""Exact similarity join of embeddings: all pairs above a cosine, found cell by cell.

On the unit sphere a cosine of at least c is a distance of at most r = sqrt(2 - 2c).  Every vector lives in the cell of its
nearest pivot.  By the triangle inequality it can only have neighbours in a cell whose pivot is no further away
than the cell's radius plus r, so it is also sent there, and each cell is joined on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.components import connected_components
from linkpulse.llm.storage import stored

#: Vectors that a cell should hold, and visitors that one task compares with them at once.
CELL_ROWS, VISITOR_ROWS = 4096, 16384
#: Rows of the similarity matrix held at once.
BLOCK = 512


def unit_vectors(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors are padded with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * rows @ pivots.T, 0))


def link_cell(group: pd.DataFrame, width: int, cosine: float) -> pd.DataFrame:
    """Compare a cell's visitors with its residents.

    Gives ``(a, n, b)``: the number of vectors linked to visitor ``a`` here with one of them, and further links
    (n = 0) that connect residents which share a visitor.  That is a spanning forest, never all pairs.
    """
    home, guests = group[group["resident"]], group[~group["resident"]]
    ids, weights, at_home = home["id"].to_numpy(), home["copies"].to_numpy(), unit_vectors(home["embedding"], width)
    label, found = np.arange(len(home)), []
    for start in range(0, len(guests) if len(home) else 0, BLOCK):
        block = guests.iloc[start:start + BLOCK]
        near = unit_vectors(block["embedding"], width) @ at_home.T >= cosine
        near &= block["id"].to_numpy()[:, None] != ids
        for row in np.flatnonzero(near.any(axis=1)):
            linked = np.flatnonzero(near[row])
            found.append((block["id"].iat[row], weights[linked].sum(), ids[linked[0]]))
            first, *others = np.unique(label[linked])
            if others:
                found += [(ids[first], 0, ids[other]) for other in others]
                label[np.isin(label, others)] = first
    return pd.DataFrame(found, columns=["a", "n", "b"])


def link_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Two vectors are linked if their cosine is at least ``cosine``; ``component_id`` is the smallest id reachable over links.
    Equal vectors are compared once and counted for each.  A null or zero vector, and one with a null, infinite or NaN
    component, is linked with nothing.  Vectors of different lengths are compared as if padded with zeros.
    A cell with many vectors is split over several tasks, as are its visitors.
    """
    usable = F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    classes = rows.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = stored(classes, "vector-classes")
    total, width = classes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    cells = -(-total // CELL_ROWS)
    pivots = unit_vectors(classes.orderBy(F.xxhash64("id"), "id").limit(cells).toPandas()["embedding"], width)
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    @F.pandas_udf("cell int, distance double")
    def nearest(batch: pd.Series) -> pd.DataFrame:
        away = distances(unit_vectors(batch, width), pivots)
        return pd.DataFrame({"cell": away.argmin(axis=1), "distance": away.min(axis=1)})

    homes = stored(classes.withColumn("home", nearest("embedding")).select("*", "home.*").drop("home"), "vector-cells")
    borders = homes.groupBy("cell").agg(F.max("distance").alias("radius")).toPandas().set_index("cell")
    radius = borders["radius"].reindex(range(len(pivots)), fill_value=-np.inf).to_numpy()

    @F.pandas_udf("array<int>")
    def visited(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            near = distances(unit_vectors(batch, width), pivots) <= radius + reach
            yield pd.Series([np.flatnonzero(row).astype(np.int32) for row in near])

    # A cell is cut by its own residents (parts) and its own visitors (shares), so a vector is copied only as its cells need.
    homes = stored(homes.withColumn("visits", visited("embedding")), "vector-visits")
    crowds = homes.select(F.explode("visits").alias("cell")).groupBy("cell").agg(F.floor((F.count("*") - 1) / VISITOR_ROWS + 1).alias("shares"))
    sizes = homes.groupBy("cell").agg(F.floor(F.count("*") / CELL_ROWS + 1).alias("parts")).join(crowds, "cell")
    sizes = stored(sizes, "vector-cell-sizes")
    dealt = lambda count, *salt: F.pmod(F.xxhash64("id", *salt), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    row = ["id", "copies", "embedding"]
    residents = homes.join(sizes, "cell").select(*row, F.lit(True).alias("resident"), "cell", dealt("parts").alias("part"), every("shares").alias("share"))
    guests = homes.select(*row, F.explode("visits").alias("cell")).join(sizes, "cell").select(
        *row, F.lit(False).alias("resident"), "cell", every("parts").alias("part"), dealt("shares", F.lit("share")).alias("share"))
    links = residents.unionByName(guests).groupBy("cell", "part", "share").applyInPandas(
        lambda group: link_cell(group, width, cosine), "a long, n long, b long")
    links = stored(links, "vector-links")
    groups = connected_components(links)
    counts = links.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "id")
    linked = stored(groups.join(counts, "id", "left"), "vector-groups")

    repeated = stored(classes.where("copies > 1"), "vector-copies")
    named = rows.join(repeated.withColumn("usable", F.lit(True)), ["embedding", "usable"], "left").select(
        "vec_id", F.coalesce("id", "vec_id").alias("id"), (F.coalesce("copies", F.lit(1)) - 1).alias("others"))
    return named.join(linked, "id", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("others")).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
