"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.dealing import SHARE
from ratebook.operators.ranges import code_bin


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``on`` where NULL matches NULL, keeping one copy of the keys.

    Spark plans a null-safe equality as a hash or sort-merge key, so this is
    as cheap as a plain equi-join.
    """
    on = list(on)
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in on]
    joined = left.join(renamed, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        for c in on:
            joined = joined.withColumn(c, F.coalesce(left[c], renamed[f"__r_{c}"]))
    return joined.drop(*[f"__r_{c}" for c in on])


def keep_pairs(df: DataFrame, pairs: DataFrame, first: str, second: str) -> DataFrame:
    """The rows of ``df`` whose two keys occur in ``pairs``, where a NULL ``second`` matches NULL.

    The pairs are put together to one row per ``first``, so rows that are dealt out
    by ``first`` already stay where they are.  So do rows with the share of a provider: each
    pair then stands under both shares that its rows can have.
    """
    on = [first]
    if SHARE in df.columns:
        on.append(SHARE)
        shares = F.array_distinct(F.array(F.lit(""), F.coalesce(code_bin(second), F.lit(""))))
        pairs = pairs.withColumn(SHARE, F.explode(shares))
    known = pairs.groupBy(*on).agg(
        F.collect_set(second).alias("__seconds"), F.max(F.isnull(second)).alias("__null")
    )
    found = F.coalesce(F.array_contains("__seconds", F.col(second)), F.col("__null"))
    return df.join(known, on).filter(found).drop("__seconds", "__null")
