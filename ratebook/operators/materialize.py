"""Computing an intermediate result once for several consumers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ratebook.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the session's checkpoint folder and read it from there.

    Used where one plan feeds several branches (statistics, ranks, names):
    exchange reuse cannot be relied on once the branches prune columns
    differently, and re-pricing every tier per branch would multiply the
    cost.  The rows are written as Parquet, a small part of what a checkpoint
    of the same rows takes, and each branch reads only its own columns.  The
    folder is shared, reliable storage, so a lost executor does not force a
    recomputation.
    """
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
