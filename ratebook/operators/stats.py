"""Two-level network statistics: a mean per provider, then statistics of those means.

Provider means stay exact decimals (``decimal(38,16)``) so that equality and
"above the mean" comparisons do not depend on partition order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.operators.dealing import SHARE, keys_of
from ratebook.operators.joins import join_null_safe

MEAN_TYPE = "decimal(38,16)"
SUM_TYPE = "decimal(28,6)"


def exact_mean(total: Column, rows: Column) -> Column:
    return (total / rows.cast("decimal(20,0)")).cast(MEAN_TYPE)


def rate_sums(rates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum and number of the rates per ``by``: columns *by, rate_sum, rate_rows.

    ``rates`` holds single rates or such sums, which add up further, so a table
    of sums can be stored once and serve every coarser grouping.  A partial
    aggregate: the shuffle carries one row per group and map task.
    """
    if "rate_sum" in rates.columns:
        total, rows = F.sum("rate_sum").cast(SUM_TYPE), F.sum("rate_rows")
    else:
        total, rows = F.sum("rate"), F.count(F.lit(1))
    return rates.groupBy(*keys_of(rates, *by)).agg(total.alias("rate_sum"), rows.alias("rate_rows")).drop(SHARE)


def provider_means(rates: DataFrame, by: Sequence[str] = ("procedure_code",)) -> DataFrame:
    """Mean rate of each provider within ``by``: columns *by, provider_id,
    rate_sum, rate_rows, provider_mean.
    """
    return rate_sums(rates, [*by, "provider_id"]).withColumn(
        "provider_mean", exact_mean(F.col("rate_sum"), F.col("rate_rows"))
    )


def network_stats(means: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per ``by``: providers, network mean / min / max of provider means
    (decimals) and the row-weighted mean, all with partial aggregation.
    """
    return means.groupBy(*by).agg(
        F.count(F.lit(1)).alias("providers"),
        F.avg("provider_mean").cast(MEAN_TYPE).alias("network_mean"),
        F.min("provider_mean").alias("network_min"),
        F.max("provider_mean").alias("network_max"),
        exact_mean(F.sum("rate_sum").cast(SUM_TYPE), F.sum("rate_rows")).alias("row_mean"),
        F.sum("rate_rows").alias("rate_rows"),
    )


def with_network_mean(
    means: DataFrame, stats: DataFrame, by: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Set each provider mean beside its group's network mean and ``also`` other statistics.

    The statistics hold one row per group, so the join side is small and a hot
    group is never gathered into a single task.
    """
    return join_null_safe(means, stats.select(*by, "network_mean", *also), by, "inner")


def named_extremes(
    means: DataFrame, stats: DataFrame, names: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Per group, the smallest non-NULL provider name (binary order) among the
    providers at the lowest and at the highest mean; NULL if all are NULL.

    Only the providers at an extreme of ``stats`` meet their names (provider_id,
    provider_name).
    """
    beside = with_network_mean(means, stats, by, ("network_min", "network_max"))
    lowest, highest = (F.col("provider_mean") == F.col(c) for c in ("network_min", "network_max"))
    named = beside.filter(lowest | highest).join(names, "provider_id", "left")
    return named.groupBy(*by).agg(
        F.min(F.when(lowest, F.col("provider_name"))).alias("lowest_provider"),
        F.min(F.when(highest, F.col("provider_name"))).alias("highest_provider"),
    )
