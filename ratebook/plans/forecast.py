"""What recent months will have paid once their late claims are in."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.config import BILLING_MONTHS
from ratebook.functions.claims import window_months
from ratebook.functions.validity import ts
from ratebook.plans.billing import paid_lines
from ratebook.sources.tables import Sources

AMOUNT = "decimal(28,2)"
MEASURES = ("paid_qty", "paid_amount")


def _month_number(at: Column | str) -> Column:
    return F.year(at) * 12 + F.month(at)


def _growth(total: Column, before: Column) -> Column:
    """By how much one more month of delay multiplies what was paid; 1 where nothing was."""
    known = (total > 0) & (before > 0)
    return F.when(known, total.cast("double") / before.cast("double")).otherwise(F.lit(1.0))


def paid_completion_forecast(src: Sources, as_of: datetime) -> DataFrame:
    """Paid volume of the twelve closed months, and what it will come to (chain-ladder method).

    Lines are summed by the age of their service month and by the months until
    their claim was received.  All months old enough show by which factor each
    further month of delay raises what had been paid before; a month's forecast
    is what it paid times the factors of the delays still ahead of it.  After
    the first aggregation there is one row per age and delay.
    """
    this_month = as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    last_closed = this_month.year * 12 + this_month.month - 1
    lines = paid_lines(
        src, as_of, windowed=False, extra=("service_at", "received_at"), where=F.col("service_at") < ts(this_month)
    ).filter(F.col("received_at").isNull() | (F.col("received_at") < ts(this_month)))
    served = _month_number("service_at")
    delay = F.greatest(F.coalesce(_month_number("received_at") - served, F.lit(0)), F.lit(0))
    sums = lines.groupBy((F.lit(last_closed) - served).alias("age"), delay.alias("delay")).agg(
        *(F.sum(m).cast(AMOUNT).alias(m) for m in MEASURES)
    )

    # A sum counts towards every delay from its own up to the age of its month.
    upto = sums.filter("age > 0").withColumn("d", F.explode(F.sequence(F.greatest("delay", F.lit(1)), F.col("age"))))
    earlier = F.col("delay") < F.col("d")
    factors = upto.groupBy("d").agg(
        *(_growth(F.sum(m), F.sum(F.when(earlier, F.col(m)))).alias(f"__{m}") for m in MEASURES)
    )
    ahead = factors.withColumn("age", F.explode(F.sequence(F.lit(0), F.least(F.col("d"), F.lit(BILLING_MONTHS)) - 1)))
    ahead = ahead.groupBy("age").agg(*(F.product(f"__{m}").alias(f"__{m}") for m in MEASURES))

    months = src.spark.createDataFrame(
        [(y, m, last_closed - y * 12 - m) for y, m in window_months(as_of)], "year int, month int, age int"
    )
    paid = sums.groupBy("age").agg(*(F.sum(m).alias(m) for m in MEASURES))
    out = months.join(paid, "age", "left").join(ahead, "age", "left")
    columns = []
    for m in MEASURES:
        sofar = F.coalesce(F.col(m), F.lit(0)).cast(AMOUNT)
        expected = sofar.cast("double") * F.coalesce(F.col(f"__{m}"), F.lit(1.0))
        columns += [sofar.alias(m), expected.alias(m.replace("paid", "forecast"))]
    return out.select("year", "month", *columns)
