"""Measures under a user's selection, in total and by each value of every dimension."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.config import HAS_PRODUCTION
from ratebook.operators.joins import join_null_safe
from ratebook.operators.materialize import materialize
from ratebook.operators.stats import exact_mean, rate_sums
from ratebook.plans.measures import SUMMARY, means_summary, network_kpis, stored_stats
from ratebook.plans.reports import AMOUNT, dim_production

EVERY = "Todos"
BY_VALUE = ("dimension", "value")
# Dimensions of the rates alone: billing knows no contract regime or negotiation type.
RATE_ONLY = ("REGIME", "NEGOTIATION_TYPE")


@dataclass(frozen=True)
class Selection:
    """The values that a user keeps of each dimension; None keeps all.

    A None within a list keeps rows without a value.  ``months`` are written
    like 2024-05 and restrict billing only; ``production`` keeps the providers
    with (Sim) or without (Não) billed activity, or all (Todos).
    """

    provider_ids: Sequence[int | None] | None = None
    states: Sequence[str | None] | None = None
    specialties: Sequence[str | None] | None = None
    procedure_codes: Sequence[str | None] | None = None
    regimes: Sequence[str | None] | None = None
    negotiation_types: Sequence[str | None] | None = None
    months: Sequence[str] | None = None
    production: str = HAS_PRODUCTION


def among(col: str | Column, values: Sequence | None) -> Column:
    """Whether a value is one of ``values``, where None stands for NULL; always, if there is no list."""
    if values is None:
        return F.lit(True)
    col = F.col(col) if isinstance(col, str) else col
    known = [v for v in values if v is not None]
    found = F.coalesce(col.isin(known), F.lit(False)) if known else F.lit(False)
    return found | col.isNull() if None in values else found


def selected_providers(
    chosen: Selection, providers: DataFrame, specialties: DataFrame, billing: DataFrame
) -> DataFrame:
    """The selected providers with their state and the array of their specialties."""
    kept = providers.filter(among("provider_id", chosen.provider_ids) & among("state", chosen.states)).select(
        "provider_id", "state"
    )
    if chosen.production != EVERY:
        flags = dim_production(providers, billing).filter(F.col("has_production") == chosen.production)
        kept = kept.join(flags, "provider_id", "left_semi")
    named = specialties.groupBy("provider_id").agg(F.collect_set("specialty").alias("specialties"))
    kept = kept.join(named, "provider_id", "left").withColumn("specialties", F.coalesce("specialties", F.array()))
    if chosen.specialties is not None:
        wanted = F.exists("specialties", lambda s: among(s, chosen.specialties))
        if None in chosen.specialties:
            wanted = wanted | (F.size("specialties") == 0)
        kept = kept.filter(wanted)
    return kept


def select_rates(chosen: Selection, rates: DataFrame) -> DataFrame:
    """Rates of the selected procedures, regimes and negotiation types."""
    return rates.filter(
        among("procedure_code", chosen.procedure_codes)
        & among("regime", chosen.regimes)
        & among("negotiation_type", chosen.negotiation_types)
    )


def select_billing(chosen: Selection, billing: DataFrame) -> DataFrame:
    """Billed activity of the selected procedures and months."""
    month = F.format_string("%04d-%02d", F.col("year"), F.col("month"))
    return billing.filter(among("procedure_code", chosen.procedure_codes) & among(month, chosen.months))


def _cell(dimension: str, value: Column) -> Column:
    return F.struct(F.lit(dimension).alias("dimension"), value.cast("string").alias("value"))


def _cells(grouped: DataFrame, kept: DataFrame, finer: dict[str, str]) -> DataFrame:
    """Put sums by provider, and by provider and one more column, under their dimensions and values.

    ``finer`` maps the further columns to their dimensions.  Sums of a
    provider alone count in total, for its state and for each specialty.
    """
    cells = F.when(F.lit(False), F.array(_cell("", F.lit(None))))
    for column, dimension in finer.items():
        cells = cells.when(F.col(f"by_{column}"), F.array(_cell(dimension, F.col(column))))
    own = F.array(_cell("ALL", F.lit("ALL")), _cell("STATE", F.col("state")))
    cells = cells.otherwise(F.concat(own, F.transform("specialties", lambda s: _cell("SPECIALTY", s))))
    joined = grouped.join(kept, "provider_id", "inner").withColumn("cell", F.explode(cells))
    return joined.select("cell.*", *[c for c in grouped.columns if c not in finer and not c.startswith("by_")])


def _grouped(df: DataFrame, finer: Sequence[str], *sums: Column) -> DataFrame:
    """Sums by provider and by provider and each further column, in one pass over the rows."""
    sets = [["provider_id"], *[["provider_id", c] for c in finer]]
    flags = [(F.grouping(c) == 0).alias(f"by_{c}") for c in finer]
    return df.groupingSets(sets, "provider_id", *finer).agg(*sums, *flags)


def selection_kpis(
    chosen: Selection, rates: DataFrame, billing: DataFrame, providers: DataFrame, specialties: DataFrame
) -> DataFrame:
    """Rate and volume measures of a selection: in total and by state, specialty,
    procedure, care regime and negotiation type.

    Providers (by id, state, specialty and production) and procedures restrict
    both facts.  A provider counts under each of its specialties.  Volume is
    NULL under the dimensions that only rates have.

    Each fact is read once and reduced to sums per provider, by grouping sets,
    before these fan out to the dimensions; statistics of provider means
    then follow for all dimensions together.
    """
    kept = materialize(selected_providers(chosen, providers, specialties, billing))
    finer = {"procedure_code": "PROCEDURE", "regime": "REGIME", "negotiation_type": "NEGOTIATION_TYPE"}
    # Few columns are left once rates are summed by them, and the grouping sets copy sums instead of rows.
    sums = rate_sums(select_rates(chosen, rates), ["provider_id", *finer])
    by_provider = _grouped(
        sums, list(finer), F.sum("rate_sum").cast("decimal(28,6)").alias("rate_sum"), F.sum("rate_rows").alias("rate_rows")
    )
    means = materialize(
        _cells(by_provider, kept, finer).withColumn("provider_mean", exact_mean(F.col("rate_sum"), F.col("rate_rows")))
    )
    priced = means_summary(means, stored_stats(means, BY_VALUE), BY_VALUE)

    paid = _grouped(
        select_billing(chosen, billing), ["procedure_code"],
        F.sum("paid_qty").alias("visits"), F.sum("paid_amount").alias("paid"),
    )
    volume = _cells(paid, kept, {"procedure_code": "PROCEDURE"}).groupBy(*BY_VALUE).agg(
        F.sum("visits").alias("visits"), F.sum("paid").alias("paid")
    )

    def amount(name: str) -> Column:
        return F.when(~F.col("dimension").isin(*RATE_ONLY), F.coalesce(F.col(name), F.lit(0))).cast(AMOUNT).alias(name)

    def count(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)

    return join_null_safe(priced, volume, BY_VALUE, "full").select(
        *BY_VALUE, count("providers"), F.col("row_mean").cast("double").alias("negotiated_rate"),
        *[F.col(c).cast("double").alias(c) for c in SUMMARY], count("above_mean"), amount("visits"), amount("paid"),
    )


def slice_model(
    chosen: Selection, rates: DataFrame, billing: DataFrame, providers: DataFrame, specialties: DataFrame
) -> DataFrame:
    """The dashboard card of each procedure within a selection; provider names
    are searched within it only."""
    kept = selected_providers(chosen, providers, specialties, billing)
    return network_kpis(select_rates(chosen, rates).join(kept, "provider_id", "left_semi"), providers)
