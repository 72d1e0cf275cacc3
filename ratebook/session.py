"""Spark settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution
# re-plans joins with runtime sizes, splits skewed partitions (one hospital
# network is payee of a large share of claims) and coalesces small shuffle
# partitions; Parquet timestamps without zone stay zone-free.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # The streams remember every line that they counted, which is more than the heap should hold.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, to which jobs
    write to cut long lineages.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    return path.rstrip("/")


def model_dir(spark: SparkSession) -> str:
    """Where model tables and streaming progress go when a job has no explicit target.

    ``spark.ratebook.model.dir`` names a folder that later sessions find again.
    Without it the session's shared folder serves, which Spark names anew for
    each session.
    """
    return spark.conf.get("spark.ratebook.model.dir", None) or shared_dir(spark)
