"""Resolution of competing candidate rates per rate key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.dealing import keys_of
from ratebook.operators.instants import HELD, keep_lowest

RATE_KEY = ("provider_id", "procedure_code", "occupation_norm", "age_band")


def keep_min_priority(df: DataFrame, key: Sequence[str] = RATE_KEY) -> DataFrame:
    """Keep every row at the lowest priority of its key; NULL keys group together.

    ``rank() == 1`` lets Spark insert a partial window-group limit before the
    shuffle, so losing tiers are pruned map-side.
    """
    key = keys_of(df, *key)
    if HELD in df.columns:
        return keep_lowest(df, key, "priority").withColumnRenamed("priority", "min_priority")
    w = Window.partitionBy(*key).orderBy(F.col("priority"))
    return (
        df.withColumn("__rank", F.rank().over(w))
        .filter(F.col("__rank") == 1)
        .drop("__rank")
        .withColumnRenamed("priority", "min_priority")
    )


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key, the first in ``order``."""
    w = Window.partitionBy(*keys_of(df, *key)).orderBy(*order)
    return (
        df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
    )
