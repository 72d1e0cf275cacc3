"""An idempotent keyed sink for ``foreachBatch``.

Each micro-batch writes its updated rows into a folder named by its batch
id, overwriting it if the batch is replayed after a restart; the current
table is the newest row of every key.  Nothing is rewritten except the
batch's own folder, and a replayed batch produces the same folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def latest_rows(spark: SparkSession, path: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Newest version of every key over all batch folders (one row per key)."""
    updates = spark.read.parquet(path)
    value_cols = [c for c in columns if c not in key]
    newest = updates.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("__v")
    )
    return newest.select(*key, *[F.col(f"__v.{c}").alias(c) for c in value_cols]).select(*columns)
