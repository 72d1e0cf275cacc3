"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.materialize import materialize


ROWS_PER_PARTITION = 200_000


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked id with the smallest id it reaches.

    Returns node and component, for ids that have a link to another id.  Rounds
    of large and small stars hang all neighbours of an id on the smallest one
    until nothing changes; their number grows with the logarithm of the
    longest path.  Each round is written to the checkpoint folder, in as many
    partitions as its links need.  Minima are pre-aggregated, so the neighbours
    of one id are never gathered in a task.
    """
    edges = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    )
    parts = edges.count() // ROWS_PER_PARTITION + 1
    edges, before = edges.coalesce(parts), None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct().coalesce(parts)
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = materialize(small.union(lowest).distinct().coalesce(parts))
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = after
