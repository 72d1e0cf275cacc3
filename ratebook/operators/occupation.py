"""Occupation normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_occupation(
    df: DataFrame, mapping: DataFrame, col: str = "occupation", out: str = "occupation_norm"
) -> DataFrame:
    """Add the normal form of ``col``: the mapped value of the exactly equal
    string, else the value itself; NULL stays NULL.

    The map has one row per raw value, so the left join never fans out.
    """
    m = mapping.select(
        F.col("occupation").alias("__occ"), F.col("occupation_norm").alias("__norm")
    )
    joined = df.join(m, df[col] == m["__occ"], "left")
    mapped = F.when(F.col("__occ").isNotNull(), F.col("__norm")).otherwise(F.col(col))
    return joined.withColumn(out, mapped).drop("__occ", "__norm")


def occupation_forms(contracts: DataFrame, lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every distinct non-NULL occupation of contracts and claim lines with its
    normal form and whether the map knows it."""
    seen = (
        contracts.select("occupation")
        .unionByName(lines.select("occupation"))
        .filter(F.col("occupation").isNotNull())
        .distinct()
    )
    m = mapping.select(
        F.col("occupation").alias("__occ"), F.col("occupation_norm").alias("__norm")
    )
    joined = seen.join(m, seen["occupation"] == m["__occ"], "left")
    return joined.select(
        "occupation",
        F.when(F.col("__occ").isNotNull(), F.col("__norm")).otherwise(F.col("occupation"))
        .alias("occupation_norm"),
        F.col("__occ").isNotNull().alias("in_map"),
    )
