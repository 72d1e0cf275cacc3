"""Keeping resolved rates current as contract rows arrive.

Contract rows are read as a file stream.  Each micro-batch only records its
contracts in a batch-keyed folder (a replayed batch overwrites its own
folder, so a repeated row has no extra effect).  Afterwards every provider
with contracts newer than its last pricing, or priced for another date, is
priced again from all contracts seen so far.  A rate key contains the
provider, so this rewrites every key a new contract can reach.  The
maintained table is the newest pricing of each provider.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratebook.plans.rates import resolved_rates
from ratebook.sources.schemas import RESOLVED_COLUMNS, RESOLVED_SCHEMA, SCHEMAS
from ratebook.sources.tables import Sources, stream_path

# One row per provider and pricing run: the date it was priced for and its newest batch of contracts.
PRICED_SCHEMA = T.StructType(
    [
        T.StructField("provider_id", T.LongType()),
        T.StructField("as_of", T.StringType()),
        T.StructField("seen_batch", T.LongType()),
    ]
)


def _record(batch: DataFrame, base: str, batch_id: int) -> None:
    batch.dropDuplicates(["contract_id"]).write.mode("overwrite").parquet(
        f"{base}/contracts_seen/batch_id={batch_id}"
    )


def _read(spark: SparkSession, path: str, schema: T.StructType, part: str) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(part, T.LongType())])).parquet(path)


def _newest(spark: SparkSession, base: str) -> DataFrame:
    """The newest pricing run of every provider."""
    last = F.max_by(F.struct("as_of", "seen_batch"), "run").alias("last")
    priced = _read(spark, f"{base}/priced", PRICED_SCHEMA, "run")
    return priced.groupBy("provider_id").agg(F.max("run").alias("run"), last).select("provider_id", "run", "last.*")


def _reprice(src: Sources, as_of: datetime, base: str) -> None:
    """Price the providers whose newest pricing is out of date, and publish them as one run.

    The rates are written before the list of priced providers that readers
    follow, so a run that fails is made again by the next one.
    """
    spark = src.spark
    for name, schema in (("priced", PRICED_SCHEMA), ("rates", RESOLVED_SCHEMA)):
        spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(f"{base}/{name}/run=0")
    seen = _read(spark, f"{base}/contracts_seen", SCHEMAS["rate_contracts"], "batch_id")
    newest = _newest(spark, base).withColumnRenamed("provider_id", "priced_id")
    have = seen.groupBy("provider_id").agg(F.max("batch_id").alias("newest_batch"))
    current = (
        have["provider_id"].eqNullSafe(newest["priced_id"])
        & (newest["as_of"] == as_of.isoformat()) & (newest["seen_batch"] == have["newest_batch"])
    )
    stale = have.join(newest, current, "left_anti").checkpoint()
    if stale.isEmpty():
        return
    run = _read(spark, f"{base}/priced", PRICED_SCHEMA, "run").agg(F.max("run")).first()[0] or 0
    contracts = seen.drop("batch_id").dropDuplicates(["contract_id"])
    contracts = contracts.join(stale, contracts["provider_id"].eqNullSafe(stale["provider_id"]), "left_semi")
    rates = resolved_rates(src.with_table("rate_contracts", contracts), as_of)
    rates.write.mode("overwrite").parquet(f"{base}/rates/run={run + 1}")
    stale.select("provider_id", F.lit(as_of.isoformat()).alias("as_of"), F.col("newest_batch").alias("seen_batch")).write.mode(
        "overwrite"
    ).parquet(f"{base}/priced/run={run + 1}")


def stream_contract_rates(src: Sources, as_of: datetime, target: str) -> DataFrame:
    spark = src.spark
    base = f"{target}/streams/contract_rates"
    stream = spark.readStream.schema(SCHEMAS["rate_contracts"]).parquet(
        stream_path(src.location, "rate_contracts")
    )
    query = (
        stream.writeStream.option("checkpointLocation", f"{base}/_checkpoint")
        .foreachBatch(lambda df, bid: _record(df, base, bid))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _reprice(src, as_of, base)
    return current_rates(spark, base)


def current_rates(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the newest pricing of every provider."""
    newest = _newest(spark, base)
    rates = _read(spark, f"{base}/rates", RESOLVED_SCHEMA, "run")
    cond = rates["provider_id"].eqNullSafe(newest["provider_id"]) & (rates["run"] == newest["run"])
    return rates.join(newest, cond, "left_semi").select(*RESOLVED_COLUMNS)
