"""Near-duplicate vectors by an exact range join in metric space.

Unit vectors with a cosine of at least c lie within r = sqrt(2 - 2c) of each
other.  Pivots part the vectors of a label into cells by nearest pivot.  Two
vectors within r that fall into different cells both lie within r of the border
between these cells, so each cell also gets the foreign vectors that close to
it, and the cells are joined on their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.components import connected_components
from ratebook.operators.materialize import materialize

CELL_ROWS = 4_096
PIVOTS = 256
_VECTOR = "id long, copies long, label string, vector array<double>"


def _matrix(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _assign(radius: float):
    """Cells of each vector: its own, and those it may have a partner in."""

    def assign(vectors: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"row": [], "cell": [], "own": []})
        p = _matrix(pivots.sort_values("id")["vector"])
        near = _matrix(vectors["vector"]) @ p.T
        own = near.argmax(axis=1)
        # Distance to the plane between two pivots: difference of the cosines over the pivots' distance.
        apart = np.sqrt(np.maximum(2 - 2 * (p @ p.T), 0))
        best = near[np.arange(len(near)), own]
        rows, cells = np.nonzero(best[:, None] - near <= radius * apart[own] + 1e-9)
        out = vectors.iloc[rows].assign(cell=cells, own=cells == own[rows])
        return out[["id", "copies", "label", "vector", "cell", "own"]]

    return assign


def _join(threshold: float):
    """Links of a chunk of a cell's own vectors to one chunk of all vectors in the cell."""

    def join(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "links": [], "hub": []})
        a, b = left["id"].to_numpy(), right["id"].to_numpy()
        copies = right["copies"].to_numpy()
        linked = _matrix(left["vector"]) @ _matrix(right["vector"]).T >= threshold
        linked &= a[:, None] != b[None, :]
        links = linked @ copies
        # A spanning forest stands for the links: labels spread until each part has one.
        hub, other = a.copy(), b.copy()
        top = np.iinfo(np.int64).max
        rows, columns = np.nonzero(linked)
        while len(rows):
            seen = np.full(len(b), top)
            np.minimum.at(seen, columns, hub[rows])
            other = np.minimum(other, seen)
            seen = np.full(len(a), top)
            np.minimum.at(seen, rows, other[columns])
            new = np.minimum(hub, seen)
            if (new == hub).all():
                break
            hub = new
        ids = np.concatenate([a, b[other != b]])
        hubs = np.concatenate([hub, other[other != b]])
        counts = np.concatenate([links, np.zeros(len(ids) - len(a), np.int64)])
        return pd.DataFrame({"id": ids, "links": counts, "hub": hubs})

    return join


def near_vectors(
    vectors: DataFrame, threshold: float = 0.93, cell_rows: int = CELL_ROWS, max_pivots: int = PIVOTS
) -> DataFrame:
    """Link all vectors of equal label whose cosine reaches the threshold, and group them.

    ``vectors`` holds vec_id, embedding and label.  Returns one row per vec_id:
    n_links (other vectors linked directly), component_id (smallest id reachable
    by links) and kept (whether that is the vector itself).

    A vector that is null, empty, all zero or holds a null or non-finite
    component links with nothing, and neither does one without a label.  Of
    rows that share an id the smallest (label, embedding) counts.  Rows without
    an id are left out, as no link can name them.  Vectors of different length
    count as different labels.

    Equal vectors are joined once and counted by their number.  Cells larger
    than ``cell_rows`` are cut into chunks that meet pairwise, so a task holds
    two chunks at most and finds no fewer links.
    """
    rows = vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    once = rows.agg(F.min(F.struct("label", F.col("embedding").cast("array<double>").alias("v"))).alias("r"))
    finite = F.forall("r.v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    sound = F.coalesce(
        F.col("r.label").isNotNull() & finite & F.exists("r.v", lambda x: x != 0), F.lit(False)
    )
    every = materialize(
        once.select(
            "vec_id",
            F.when(sound, F.col("r.v")).alias("vector"),
            F.when(sound, F.concat_ws("/", F.col("r.label").cast("string"), F.size("r.v"))).alias("label"),
        )
    )
    valid = every.where("label is not null")
    first = materialize(
        valid.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )

    # Pivots: as many as fill cells of the wanted size, chosen by a hash of the id.
    sizes = first.groupBy("label").agg(F.count("*").alias("n"))
    chance = F.least(F.lit(max_pivots), F.ceil(F.col("n") / cell_rows)) / F.col("n")
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    pivots = first.join(sizes, "label").where((F.col("n") > cell_rows) & (drawn < chance))
    lowest = first.groupBy("label").agg(F.min_by(F.struct("id", "vector"), "id").alias("p")).select("label", "p.*")
    pivots = pivots.select("label", "id", "vector").union(lowest.select("label", "id", "vector")).distinct()

    # Each label is dealt out in salted portions, and its pivots go to every portion.
    portions = sizes.select("label", F.ceil(F.col("n") / cell_rows).cast("int").alias("portions"))
    dealt = first.join(portions, "label").withColumn("portion", F.pmod(F.xxhash64("id"), F.col("portions")))
    spread = pivots.join(portions, "label").withColumn("portion", F.explode(F.expr("sequence(0L, portions - 1L)")))
    radius = math.sqrt(2 - 2 * threshold)
    placed = materialize(
        dealt.select("id", "copies", "label", "vector", "portion")
        .groupBy("label", "portion")
        .cogroup(_renewed(spread.select("label", "portion", "id", "vector")).groupBy("label", "portion"))
        .applyInPandas(_assign(radius), f"{_VECTOR}, cell int, own boolean")
    )

    left, right = cell_chunks(placed, cell_rows)
    keys = ["label", "cell", "i", "j"]
    found = materialize(
        left.groupBy(*keys)
        .cogroup(_renewed(right).groupBy(*keys))
        .applyInPandas(_join(threshold), "id long, links long, hub long")
    )

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "id", "hub")
    known = first.join(counts, "id", "left").join(groups, first["id"] == groups["node"], "left")
    labelled = known.select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    joined = every.join(labelled, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def cell_chunks(placed: DataFrame, cell_rows: int) -> tuple[DataFrame, DataFrame]:
    """Own vectors and all vectors of each cell, dealt to the chunk pairs (i, j) that meet.

    Own vectors are cut by their own number, so a cell that is large through
    vectors from beyond its borders does not multiply the rest.
    """
    sizes = placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if("own") / cell_rows).cast("int").alias("own_chunks"),
        F.ceil(F.count("*") / cell_rows).cast("int").alias("chunks"),
    )
    cut = placed.join(sizes.where("own_chunks > 0"), ["label", "cell"])

    def dealt(rows: DataFrame, own: str, other: str, i: str, j: str) -> DataFrame:
        chunk = F.pmod(F.xxhash64("id"), own).alias("chunk")
        met = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other).cast("long") - 1)).alias("met")
        return rows.select("id", "copies", "vector", "label", "cell", chunk, met).withColumnsRenamed({"chunk": i, "met": j})

    keys = ["id", "copies", "vector", "label", "cell", "i", "j"]
    left = dealt(cut.where("own"), "own_chunks", "chunks", "i", "j")
    return left, dealt(cut, "chunks", "own_chunks", "j", "i").select(*keys)


def _renewed(df: DataFrame) -> DataFrame:
    """The same columns as new ones, so that a cogroup tells its two sides apart."""
    return df.toDF(*df.columns)
