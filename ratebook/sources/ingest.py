"""Landing of the raw extracts: typed read, repeat removal and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.sources.schemas import RAW_TABLES, SCHEMAS
from ratebook.sources.tables import read_table, table_path


def check_schema(spark: SparkSession, location: str, name: str) -> None:
    """Fail when a stored column is missing or has another type than declared.

    The Parquet reader alone would widen narrower types and read a missing
    column as NULL.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(location, name)).schema}
    wrong = [
        f"{f.name} is {stored[f.name].simpleString() if f.name in stored else 'missing'}, not {f.dataType.simpleString()}"
        for f in SCHEMAS[name] if stored.get(f.name) != f.dataType
    ]
    if wrong:
        raise TypeError(f"{name}: {'; '.join(wrong)}")


def ingest_table(spark: SparkSession, location: str, name: str, target: str) -> DataFrame:
    """Land one extract and return its counts (one row).

    The table must be stored with its declared columns and types.  It is grouped on all columns once so that exact repeats collapse (NULLs
    compare equal in grouping), and that grouping is checkpointed.  Rows with
    a key land in ``clean/<name>``, rows without one in ``quarantine/<name>``.
    """
    check_schema(spark, location, name)
    df = read_table(spark, location, name)
    cols = SCHEMAS[name].fieldNames()
    key = cols[0]
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies")).checkpoint()
    grouped.filter(F.col(key).isNotNull()).drop("__copies").write.mode("overwrite").parquet(
        f"{target}/clean/{name}"
    )
    grouped.filter(F.col(key).isNull()).drop("__copies").write.mode("overwrite").parquet(
        f"{target}/quarantine/{name}"
    )
    return grouped.agg(
        F.sum("__copies").alias("rows_read"),
        F.count(F.lit(1)).alias("__distinct"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("__copies"))), F.lit(0)).alias(
            "null_key_rows"
        ),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
        (F.coalesce(F.col("rows_read"), F.lit(0)) - F.col("__distinct")).cast("long")
        .alias("repeated_rows"),
        F.col("null_key_rows").cast("long").alias("null_key_rows"),
    )


def ingest_sources(spark: SparkSession, location: str, target: str) -> DataFrame:
    """Land every raw extract and report rows read, exact repeats and rows
    without a key, one row per table."""
    parts = [ingest_table(spark, location, name, target) for name in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
