"""Resolution of the candidate rates into the resolved-rates fact."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.config import OPEN_ACCOUNT_TYPE, PACKAGE_TYPE, TIER_PACKAGE
from ratebook.operators.dealing import SHARE
from ratebook.operators.instants import one_row_each, pick
from ratebook.operators.occupation import normalize_occupation
from ratebook.operators.resolve import RATE_KEY, first_per_key, keep_min_priority
from ratebook.plans.tiers import dealt_candidates
from ratebook.sources.schemas import RESOLVED_COLUMNS
from ratebook.sources.tables import Sources


def negotiation_type(priority_col: str = "min_priority"):
    return (
        F.when(F.col(priority_col) == TIER_PACKAGE, PACKAGE_TYPE).otherwise(OPEN_ACCOUNT_TYPE)
    )


def winning_candidates(candidates: DataFrame, occupation_map: DataFrame, skip_null_rates: bool = True) -> DataFrame:
    """Normalise the occupation and keep the most specific tier per rate key.

    A tier with no registered value does not win: NULL rates are dropped
    before ranking unless ``skip_null_rates`` is False.  Ties within the
    winning tier all stay, with all columns of the candidates.
    """
    if skip_null_rates:
        candidates = candidates.filter(F.col("rate").isNotNull())
    return keep_min_priority(normalize_occupation(candidates, occupation_map), RATE_KEY)


def resolve(candidates: DataFrame, occupation_map: DataFrame, skip_null_rates: bool = True) -> DataFrame:
    """The winning candidates in the shape of the resolved-rates fact."""
    winners = winning_candidates(candidates, occupation_map, skip_null_rates)
    return pick(winners.withColumn("negotiation_type", negotiation_type()), *RESOLVED_COLUMNS)


def resolved_rates(src: Sources, as_of, skip_null_rates: bool = True) -> DataFrame:
    """The applicable negotiated rate per provider, procedure, normalised
    occupation and age band, from the most specific tier."""
    return dealt_rates(src, as_of, skip_null_rates).drop(SHARE)


def dealt_rates(src: Sources, as_of, skip_null_rates: bool = True) -> DataFrame:
    """The resolved rates with the share of their provider, if any is crowded, for measures
    that go on within provider and procedure."""
    return resolve(dealt_candidates(src, as_of), src.occupation_map, skip_null_rates)


def rate_snapshots(src: Sources, dates: tuple[datetime, ...]) -> DataFrame:
    """The resolved rates as they stood at several dates, told apart by ``snapshot``.

    Contracts are read and priced once; a rate is only copied at the end, for
    each date at which it applied.
    """
    return one_row_each(resolved_rates(src, dates), dates, "snapshot")


def single_rates(resolved: DataFrame) -> DataFrame:
    """One row per rate key: lowest rate, then regime, then occupation
    (binary order, NULLs last)."""
    order = [
        F.col("rate").asc_nulls_last(),
        F.col("regime").asc_nulls_last(),
        F.col("occupation").asc_nulls_last(),
    ]
    return first_per_key(resolved, RATE_KEY, order).select(*RESOLVED_COLUMNS)


def resolved_rates_single(src: Sources, as_of) -> DataFrame:
    return single_rates(resolved_rates(src, as_of))
