"""Exact ranks and medians within groups without sending a group to one task.

A plain ``row_number().over(partitionBy(group))`` or an exact ``median``
aggregate puts every value of a group into one task; a procedure priced by a
large share of the network would then be ranked by a single core.  Here the
values of each group are first counted in narrow cells, and neighbouring cells
are put together to buckets of like size.  The counts give each bucket's offset,
and rows are numbered inside (group, bucket) only.  The bucket is a
non-decreasing function of the value, so the numbering equals the exact global
order; the cells only decide how evenly work is spread.

The buckets are few per group and are written first, so that Spark sees their
size.  The rows then meet them without a shuffle of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.joins import join_null_safe
from ratebook.operators.materialize import materialize

DEFAULT_BUCKETS = 32
BUCKET_ROWS = 10_000
# Cells for each e-fold of the value, so that a cell is about three percent wide.
CELLS = 32


def _cell(value: str) -> Column:
    """A whole number that never falls as the value rises; NULL comes first.

    A double spans fewer than 23,000 cells on either side of 0.
    """
    v = F.col(value).cast("double")
    return F.coalesce(F.floor(F.signum(v) * F.log1p(F.abs(v)) * CELLS).cast("int"), F.lit(-(1 << 15)))


def _buckets(
    df: DataFrame, group: list[str], value: str, buckets: int, bucket_rows: int, counted: Column | None = None
) -> DataFrame:
    """The value buckets of each group: first and last cell (__start, __end), the rows in it (__size),
    before it (__offset) and in the whole group (__rows).

    ``counted`` is a number per row that __offset adds up instead of rows.  A
    group of no more than ``bucket_rows`` rows is one bucket.
    """
    one = F.lit(1) if counted is None else counted
    cells = df.groupBy(*group, _cell(value).alias("__cell")).agg(F.count(F.lit(1)).alias("__n"), F.sum(one).alias("__own"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    placed = cells.withColumns({
        "__rows": F.sum("__n").over(whole),
        "__before": F.coalesce(F.sum("__n").over(before), F.lit(0)),
        "__offset": F.coalesce(F.sum("__own").over(before), F.lit(0)),
    })
    bucket = F.when(F.col("__rows") > bucket_rows, F.floor(F.col("__before") * buckets / F.col("__rows"))).otherwise(0)
    return materialize(
        placed.groupBy(*group, bucket.alias("__bucket")).agg(
            F.min("__cell").alias("__start"), F.max("__cell").alias("__end"), F.sum("__n").alias("__size"),
            F.min("__offset").alias("__offset"), F.first("__rows").alias("__rows"),
        ).drop("__bucket")
    )


def _with_bucket(df: DataFrame, buckets: DataFrame, group: list[str], value: str, how: str = "inner") -> DataFrame:
    """Each row with the first cell (__bucket) and the __offset of its bucket, and the __rows of its group.
    With ``how="left"``, a group without buckets stays whole.

    A group's buckets are laid out cell by cell up to the last bucket, so that a row
    finds its own by position and not by a search through all of them.
    """
    steps = F.sort_array(F.collect_list(F.struct("__start", "__offset")))

    def cells_of(step: Column, k: Column) -> Column:
        following = F.get("__steps", k + 1)["__start"]
        return F.array_repeat(step, F.coalesce(following - step["__start"], F.lit(1)))

    ladders = materialize(
        buckets.groupBy(*group).agg(steps.alias("__steps"), F.first("__rows").alias("__rows")).select(
            *group, "__rows", F.get("__steps", F.lit(0))["__start"].alias("__first"),
            F.flatten(F.transform("__steps", cells_of)).alias("__ladder"),
        )
    )
    place = F.least(_cell(value) - F.col("__first"), F.size("__ladder") - 1)
    step = F.get("__ladder", place)
    return (
        join_null_safe(df, ladders, group, how)
        .withColumns({"__bucket": step["__start"], "__offset": F.coalesce(step["__offset"], F.lit(0))})
        .drop("__ladder", "__first")
    )


def _in_order(value: str, tie: str) -> list[Column]:
    """Ascending order by value and tie.  Most rows differ in the double already, which compares faster."""
    return [F.col(value).cast("double"), F.col(value), F.col(tie)]


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    tie: str,
    rank_col: str = "rank",
    count_col: str = "group_rows",
    buckets: int = DEFAULT_BUCKETS, bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``rank_col`` = 1..n by (value, tie) ascending within ``group`` and
    ``count_col`` = n.  ``value`` must be non-NULL and ``tie`` unique per group.
    """
    group = list(group)
    bucketed = _with_bucket(df, _buckets(df, group, value, buckets, bucket_rows), group, value)
    inner = Window.partitionBy(*group, "__bucket").orderBy(*_in_order(value, tie))
    ranked = bucketed.withColumn(rank_col, (F.col("__offset") + F.row_number().over(inner)).cast("int"))
    return ranked.withColumnRenamed("__rows", count_col).drop("__bucket", "__offset")


def median_within(
    df: DataFrame, group: Sequence[str], value: str, tie: str, out: str = "median",
    buckets: int = DEFAULT_BUCKETS, bucket_rows: int = DEFAULT_BUCKETS, kind: str = "double",
) -> DataFrame:
    """Exact median of ``value`` per group: the middle value, or the mean of the
    two middle values for an even count.  Returned as a double or as ``kind``.

    Only the one or two buckets that hold the middle ranks are shuffled and sorted.
    """
    group = list(group)
    low, high = F.floor((F.col("__rows") + 1) / 2), F.floor(F.col("__rows") / 2) + 1
    middle = materialize(
        _buckets(df, group, value, buckets, bucket_rows)
        .filter((F.col("__offset") < high) & (F.col("__offset") + F.col("__size") >= low))
        .groupBy(*group).agg(
            F.min("__start").alias("__start"), F.max("__end").alias("__end"),
            F.min("__offset").alias("__offset"), F.first("__rows").alias("__rows"),
        )
    )
    near = join_null_safe(df.select(*group, value, tie, _cell(value).alias("__cell")), middle, group).filter(
        F.col("__cell").between(F.col("__start"), F.col("__end"))
    )
    place = F.col("__offset") + F.row_number().over(Window.partitionBy(*group).orderBy(*_in_order(value, tie)))
    return (
        near.withColumn("__rank", place)
        .filter(F.col("__rank").isin(low, high))
        .groupBy(*group)
        .agg(F.avg(F.col(value)).cast(kind).alias(out))
    )


def count_below(
    df: DataFrame, group: Sequence[str], value: str, counted: str, out: str,
    buckets: int = DEFAULT_BUCKETS, bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add how many rows of the group have ``counted`` set and a strictly smaller ``value``.

    ``value`` must be a non-NULL ``decimal(18,6)``; ``counted`` is a boolean
    and not set where NULL.  Values are only counted in cells where a group is
    large enough to be cut.
    """
    group = list(group)
    one = F.coalesce(F.col(counted), F.lit(False)).cast("long")
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("__size"))
    large = materialize(sizes.filter(F.col("__size") > bucket_rows).drop("__size"))
    cut = _buckets(join_null_safe(df, large, group), group, value, buckets, bucket_rows, one)
    bucketed = _with_bucket(df, cut, group, value, "left")
    # Millionths are whole numbers, so that a frame can end one of them below the row's own value.
    millionths = (F.col(value) * 1_000_000).cast("long")
    smaller = Window.partitionBy(*group, "__bucket").orderBy(millionths).rangeBetween(Window.unboundedPreceding, -1)
    return bucketed.withColumn(
        out, F.col("__offset") + F.coalesce(F.sum(one).over(smaller), F.lit(0))
    ).drop("__bucket", "__offset", "__rows")
