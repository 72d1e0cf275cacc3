"""Network measures over the resolved rates.

Every measure is two-level: a mean per provider first (each provider weighs
once), then statistics of those means per group (a procedure by default).
``by`` lists the grouping columns so one job fills every cell of a report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.operators.joins import join_null_safe
from ratebook.operators.materialize import materialize
from ratebook.operators.ranking import median_within, rank_within
from ratebook.operators.stats import (
    named_extremes,
    network_stats,
    provider_means,
    with_network_mean,
)

BY = ("procedure_code",)


def provider_rates(rates: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean rate of each provider per group, rounded half-up to six places."""
    pm = provider_means(rates, by)
    return pm.select(
        *by, "provider_id", F.col("provider_mean").cast("decimal(18,6)").alias("provider_rate"),
        "rate_rows",
    )


def negotiated_rate(rates: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Row-weighted mean rate per group."""
    return rates.groupBy(*by).agg(F.avg("rate").cast("double").alias("negotiated_rate"))


def network_mean(rates: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    st = network_stats(provider_means(rates, by), by)
    return st.select(*by, F.col("network_mean").cast("double").alias("network_mean"), "providers")


def network_min(rates: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    st = network_stats(provider_means(rates, by), by)
    return st.select(*by, F.col("network_min").cast("decimal(18,6)").alias("network_min"))


def network_max(rates: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    st = network_stats(provider_means(rates, by), by)
    return st.select(*by, F.col("network_max").cast("decimal(18,6)").alias("network_max"))


def network_median(rates: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Exact median of provider means; providers without a rate do not count."""
    pm = materialize(provider_means(rates, by))
    return median_within(pm, by, "provider_mean", "provider_id", "network_median")


def stored_stats(pm: DataFrame, by: Sequence[str]) -> DataFrame:
    """Network statistics of the provider means, written once.

    They are one row per group.  Spark sees how small that is before it plans the
    joins, so the provider means meet them without being shuffled.
    """
    return materialize(network_stats(pm, by))


def _above_counts(pm: DataFrame, st: DataFrame, by: Sequence[str]) -> DataFrame:
    beside = with_network_mean(pm, st, by)
    return beside.groupBy(*by).agg(
        F.sum((F.col("provider_mean") > F.col("network_mean")).cast("long")).alias("above_mean")
    )


def providers_above_mean(rates: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Providers whose mean is strictly above the network mean (exact compare)."""
    pm = materialize(provider_means(rates, by))
    return _above_counts(pm, stored_stats(pm, by), by)


def _names(providers: DataFrame) -> DataFrame:
    return providers.select("provider_id", "provider_name")


def _extremes(rates: DataFrame, providers: DataFrame, by: Sequence[str]) -> DataFrame:
    pm = materialize(provider_means(rates, by))
    return named_extremes(pm, stored_stats(pm, by), _names(providers), by)


def lowest_rate_provider(rates: DataFrame, providers: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return _extremes(rates, providers, by).select(*by, F.col("lowest_provider").alias("provider_name"))


def highest_rate_provider(rates: DataFrame, providers: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return _extremes(rates, providers, by).select(*by, F.col("highest_provider").alias("provider_name"))


def compare_to_network(rates: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Each provider mean beside the network mean: ABOVE, EQUAL or BELOW."""
    pm = materialize(provider_means(rates, by))
    beside = with_network_mean(pm, stored_stats(pm, by), by)
    position = (
        F.when(F.col("provider_mean") > F.col("network_mean"), "ABOVE")
        .when(F.col("provider_mean") == F.col("network_mean"), "EQUAL")
        .otherwise("BELOW")
    )
    return beside.select(
        *by, "provider_id",
        F.col("provider_mean").cast("double").alias("provider_rate"),
        F.col("network_mean").cast("double").alias("network_mean"),
        position.alias("position"),
    )


def means_summary(pm: DataFrame, st: DataFrame, by: Sequence[str]) -> DataFrame:
    """Statistics ``st`` of the provider means ``pm`` with their exact median and the count above the mean."""
    out = join_null_safe(st, _above_counts(pm, st, by), by, "left")
    return join_null_safe(out, median_within(pm, by, "provider_mean", "provider_id", "network_median"), by, "left")


SUMMARY = ("network_min", "network_mean", "network_median", "network_max")


def network_kpis(rates: DataFrame, providers: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The dashboard card per group: min, mean, median and max provider means,
    the count above the mean and the names at both extremes.

    The provider means are written once, see ``kpis_of_means``.
    """
    pm = materialize(provider_means(rates, by))
    return kpis_of_means(pm, stored_stats(pm, by), providers, by)


def kpis_of_means(pm: DataFrame, st: DataFrame, providers: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The dashboard card from stored provider means and their statistics.

    All parts are per-group results of partial aggregates or of the bucketed exact
    ranking, joined on the group key.
    """
    by = list(by)
    out = join_null_safe(means_summary(pm, st, by), named_extremes(pm, st, _names(providers), by), by, "left")
    return out.select(
        *by,
        "providers",
        *[F.col(c).cast("double").alias(c) for c in SUMMARY],
        F.coalesce(F.col("above_mean"), F.lit(0)).cast("long").alias("above_mean"),
        "lowest_provider",
        "highest_provider",
    )


def provider_ranking(rates: DataFrame, providers: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Providers numbered by mean ascending (ties by id) within each group."""
    pm = materialize(provider_means(rates, by))
    return ranking_of_means(pm, stored_stats(pm, by), providers, by)


def ranking_of_means(pm: DataFrame, st: DataFrame, providers: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The ranking from stored provider means and their statistics.

    Only what the order needs is shuffled; the network mean is looked up afterwards.
    """
    ranked = rank_within(pm.select(*by, "provider_id", "provider_mean"), by, "provider_mean", "provider_id", "rank", "__n")
    return with_network_mean(ranked, st, by).join(_names(providers), "provider_id", "left").select(
        *by, "rank", "provider_id", "provider_name",
        F.col("provider_mean").cast("double").alias("provider_rate"),
        F.col("network_mean").cast("double").alias("network_mean"),
    )


def segment_rates(rates: DataFrame, segment: Sequence[str]) -> DataFrame:
    """Row-weighted and provider-weighted mean rate per segment.

    Rows are reduced to one per (segment, provider) before anything else, so
    the group shuffle carries provider totals, not rate rows.
    """
    pm = provider_means(rates, segment)
    st = network_stats(pm, segment)
    return st.select(
        *segment,
        F.col("row_mean").cast("double").alias("negotiated_rate"),
        F.col("network_mean").cast("double").alias("network_mean"),
        "providers",
        "rate_rows",
    )
