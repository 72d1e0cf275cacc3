"""Streaming paid totals as claim lines arrive.

Claim lines are read as a file stream; every other table is static.  A
line delivered twice is dropped by a stateful de-duplication on
``line_id`` (kept in the checkpointed state store), totals are a stateful
aggregation in update mode, and each micro-batch's updated totals go to an
idempotent keyed sink.  Progress and state live in the checkpoint folder, so
a stopped job restarts where it left off without counting a line twice; a
late line updates the total of its own service month.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.claims import after_month_close, window_months
from ratebook.plans.billing import billable_payees, grade_billed, line_is_paid, paid_lines
from ratebook.sources.schemas import SCHEMAS
from ratebook.sources.tables import Sources, stream_path
from ratebook.streaming.sinks import latest_rows, write_batch

AMOUNT = "decimal(28,2)"


def line_stream(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["claim_lines"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(location, "claim_lines"))


def _run(totals: DataFrame, out: str, checkpoint: str) -> None:
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, bid: write_batch(df, out, bid))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _maintain(src: Sources, base: str, sums: dict[str, Column], keys: list[str]) -> DataFrame:
    """Bring the totals of all payees and service months up to date and return them.

    What depends on the date of a report (closed months, payees in good
    standing) is left to the reader, since a line is consumed only once.
    """
    # Only lines that can count are remembered; copies are equal, so they pass or fail alike.
    unique = line_stream(src.spark, src.location).filter(line_is_paid() & grade_billed()).dropDuplicates(["line_id"])
    lines = paid_lines(src, None, windowed=False, extra=("service_at",), lines=unique)
    lines = lines.withColumn("after_close", after_month_close("service_at"))
    totals = lines.groupBy(*keys).agg(*(total.alias(name) for name, total in sums.items()))
    _run(totals, f"{base}/updates", f"{base}/_checkpoint")
    return latest_rows(src.spark, f"{base}/updates", keys, [*keys, *sums])


def stream_paid_claim_lines(src: Sources, as_of: datetime, target: str) -> DataFrame:
    """Running paid totals per provider and service month (no window)."""
    sums = {
        "lines": F.count(F.lit(1)),
        "paid_qty": F.sum("paid_qty").cast(AMOUNT),
        "paid_amount": F.sum("paid_amount").cast(AMOUNT),
    }
    keys = ["provider_id", "year", "month"]
    totals = _maintain(src, f"{target}/streams/paid_claim_lines", sums, keys)
    return totals.join(billable_payees(src, as_of), "provider_id", "left_semi")


def stream_monthly_volume(src: Sources, as_of: datetime, target: str) -> DataFrame:
    """Paid volume of the twelve closed months, maintained as lines arrive."""
    sums = {"visits": F.sum("paid_qty").cast(AMOUNT), "paid": F.sum("paid_amount").cast(AMOUNT)}
    keys = ["provider_id", "year", "month", "after_close"]
    totals = _maintain(src, f"{target}/streams/monthly_volume", sums, keys)
    closed = window_months(as_of)
    months = src.spark.createDataFrame(closed, "year int, month int")
    # The window ends at midnight of its last day; earlier months count in full.
    last = (F.col("year") == closed[-1][0]) & (F.col("month") == closed[-1][1])
    counted = totals.where(~(last & F.col("after_close"))).join(
        billable_payees(src, as_of), "provider_id", "left_semi"
    )
    current = counted.groupBy("year", "month").agg(F.sum("visits").alias("visits"), F.sum("paid").alias("paid"))
    zero = F.lit(0).cast(AMOUNT)
    return (
        months.join(current, ["year", "month"], "left")
        .select(
            "year", "month",
            F.coalesce(F.col("visits"), zero).cast(AMOUNT).alias("visits"),
            F.coalesce(F.col("paid"), zero).cast(AMOUNT).alias("paid"),
        )
        .orderBy("year", "month")
    )
