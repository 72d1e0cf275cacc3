"""The five contract tiers, each priced into the common candidate-rate shape.

A tier is priced with its lineage: the contract, price-list item and unit-value
versions behind each rate.  The rates alone are the distinct rows without it,
and Catalyst prunes the lineage from their plans.

The tiers look alike but differ in where quantities come from, how missing
unit values and percentages count, which validity test applies and which
providers are eligible.  Each tier is written out on its own.

``as_of`` may be a tuple of instants, for which all rates are then found in one
pass (see ``ratebook.operators.instants``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.config import (
    ADULT_BAND,
    CONSULTATION_CODE,
    EXCLUDED_SPECIALTIES,
    TIER_ITEM,
    TIER_PACKAGE,
    TIER_RANGE,
    TIER_REGIME_ITEM,
    TIER_REGIME_RANGE,
)
from ratebook.functions.claims import age_band
from ratebook.functions.pricing import (
    ONE,
    ZERO,
    HUNDRED,
    as_rate,
    cents,
    component,
    component_sum,
    regime_label,
    unit_price,
)
from ratebook.functions.text import excluding, is_blank
from ratebook.functions.validity import has_start, not_expired, open_ended
from ratebook.operators.dealing import SHARE, deal_out, share_of
from ratebook.operators.eligibility import eligible_providers
from ratebook.operators.instants import HELD, Instants, distinct_rows, keep_at, keep_known, pick
from ratebook.operators.joins import keep_pairs
from ratebook.operators.ranges import code_bin, expand_code_ranges, item_side, priced_items, touched_bins
from ratebook.operators.unit_values import KINDS, attach_unit_values
from ratebook.sources.schemas import CANDIDATE_COLUMNS
from ratebook.sources.tables import Sources

# What a rate was made from; NULL where a tier has no such source.
LINEAGE = ("contract_id", "item_id", "fee_version_id", "cost_version_id", "film_version_id")
RANGE_COLUMNS = (
    "contract_id", "provider_id", "price_list_id", "code_from", "code_to",
    "fee_pct", "cost_pct", "film_pct", "fee_table_id", "cost_table_id", "film_table_id",
)


def _null(kind: str) -> Column:
    return F.lit(None).cast(kind)


def as_candidates(
    df: DataFrame,
    priority: int,
    rate: Column,
    occupation: Column | None = None,
    max_age: Column | None = None,
    regime: Column | None = None,
    band: Column | None = None,
) -> DataFrame:
    """Project to the candidate shape with a constant priority, and the lineage."""
    occupation = _null("string") if occupation is None else occupation
    max_age = _null("int") if max_age is None else max_age
    regime = _null("string") if regime is None else regime
    return pick(
        df,
        F.col("provider_id").cast("bigint").alias("provider_id"),
        F.col("procedure_code").alias("procedure_code"),
        occupation.alias("occupation"),
        max_age.alias("max_age"),
        regime.alias("regime"),
        F.lit(priority).cast("int").alias("priority"),
        as_rate(rate).alias("rate"),
        (F.lit(ADULT_BAND) if band is None else band).alias("age_band"),
        *[F.col(c) if c in df.columns else _null("bigint").alias(c) for c in LINEAGE],
    )


def _rates(traced: DataFrame) -> DataFrame:
    """The distinct rates of a tier, without their lineage."""
    return distinct_rows(traced, *CANDIDATE_COLUMNS)


def _contracts(src: Sources, tier: int) -> DataFrame:
    return src.rate_contracts.filter(F.col("tier") == tier)


def _dealt(df: DataFrame, src: Sources) -> DataFrame:
    """Contracts or package items with their procedure code, dealt out by provider.

    Rates are compared within a provider only.  So contracts are shuffled before they are
    priced, and the many rates that they fan out to are made distinct, ranked and summed up
    where they arise.  The number of partitions is given, because a few megabytes of range
    contracts, which Spark would put into one task, become millions of rates.

    Providers with more contracts than a task should price are dealt out by code as well
    (see ``ratebook.operators.dealing``).
    """
    if src.crowded_providers:
        df = df.withColumn(SHARE, share_of(src.crowded_providers, code_bin("procedure_code")))
    return deal_out(df, src.contract_partitions)


def _dealt_ranges(contracts: DataFrame, src: Sources) -> DataFrame:
    """Like ``_dealt`` for range contracts: those of crowded providers get a row for each bin of codes."""
    if src.crowded_providers:
        cut = touched_bins(contracts, src.procedures, "__touched")
        own = F.when(F.col("provider_id").isin(list(src.crowded_providers)), F.col("__touched")).otherwise(F.array(F.lit("")))
        contracts = cut.withColumn(SHARE, F.explode(own)).drop("__touched")
    return deal_out(contracts, src.contract_partitions)


def _unexpired(contracts: DataFrame, as_of: Instants) -> DataFrame:
    return keep_at(contracts, lambda t: has_start("valid_from") & not_expired("valid_to", t), as_of)


def _of_eligible(df: DataFrame, src: Sources, policy: str, as_of: Instants) -> DataFrame:
    """The rows whose provider passes the policy."""
    passing = eligible_providers(src.providers, src.provider_holds, policy, as_of)
    return keep_known(df, pick(passing, "provider_id"), "provider_id")


def _codes(src: Sources) -> DataFrame:
    return src.procedures.select("procedure_id", "procedure_code")


def traced_regime_items(src: Sources, as_of) -> DataFrame:
    """Tier 1: itemised price per care regime; quantities from the contract.

    A missing film value counts as 0; any other missing operand leaves the
    rate NULL.
    """
    c = _unexpired(_contracts(src, TIER_REGIME_ITEM), as_of).join(_codes(src), "procedure_id", "inner")
    c = _dealt(_of_eligible(c, src, "tier1", as_of), src)
    c = attach_unit_values(c, src.unit_values, as_of, "not_expired")
    rate = component_sum(
        component(F.col("fee_qty"), F.col("fee_value"), F.col("fee_pct")),
        component(F.col("cost_qty"), F.col("cost_value"), F.col("cost_pct")),
        component(F.col("film_qty"), F.coalesce(F.col("film_value"), ZERO()), F.col("film_pct")),
    )
    return as_candidates(c, TIER_REGIME_ITEM, rate, regime=regime_label("regime_code"))


def regime_item_rates(src: Sources, as_of) -> DataFrame:
    """Tier 1 rates; see ``traced_regime_items``."""
    return _rates(traced_regime_items(src, as_of)).drop(SHARE)


def _with_unit_prices(contracts: DataFrame) -> DataFrame:
    """What a unit of each kind costs under a range contract, worked out before it fans out
    to the items of its list.  A missing unit value counts as 1."""
    return contracts.withColumns({
        f"{k}_price": unit_price(F.coalesce(F.col(f"{k}_value"), ONE()), F.col(f"{k}_pct")) for k in KINDS
    })


def _listed_price() -> Column:
    return component_sum(*[F.col(f"item_{k}_qty") * F.col(f"{k}_price") for k in KINDS])


def traced_regime_ranges(src: Sources, as_of) -> DataFrame:
    """Tier 2: a code range of a price list per care regime.

    Quantities come from the list items and percentages from the contract;
    every unit table must exist with a current version, and only positive
    rates are kept.
    """
    c = _of_eligible(_unexpired(_contracts(src, TIER_REGIME_RANGE), as_of), src, "tier1", as_of)
    c = _dealt_ranges(pick(c, "regime_code", *RANGE_COLUMNS), src)
    # Unit values depend on the contract alone, so they are attached before it fans out.
    c = attach_unit_values(c, src.unit_values, as_of, "not_expired", unit_tables=src.unit_tables)
    x = expand_code_ranges(_with_unit_prices(c), item_side(priced_items(src.price_list_items, src.procedures)), src.procedures)
    x = x.withColumn("__raw", _listed_price()).filter(F.col("__raw") > 0)
    return as_candidates(x, TIER_REGIME_RANGE, F.col("__raw"), regime=regime_label("regime_code"))


def regime_range_rates(src: Sources, as_of) -> DataFrame:
    """Tier 2 rates; see ``traced_regime_ranges``."""
    return _rates(traced_regime_ranges(src, as_of)).drop(SHARE)


def packages_in_force(src: Sources, as_of) -> DataFrame:
    """Package contracts whose dates and provider pass the tests of tier 3."""
    return _of_eligible(_unexpired(_contracts(src, TIER_PACKAGE), as_of), src, "tier3", as_of)


def priced_package_items(packages: DataFrame, src: Sources, as_of) -> DataFrame:
    """The elements of each package by their position, with code and ``rate``:
    fee plus cost, rounded to cents.

    An element has one row per combination of its strictly open unit versions.
    An empty package yields one row with NULL code and rate.
    """
    items = pick(
        pick(packages, "contract_id", "provider_id", F.posexplode_outer("package_items").alias("position", "item")),
        "contract_id",
        "provider_id",
        "position",
        F.col("item.generated_procedure_id").alias("procedure_id"),
        F.col("item.fee_qty").alias("fee_qty"),
        F.col("item.cost_qty").alias("cost_qty"),
        F.col("item.fee_table_id").alias("fee_table_id"),
        F.col("item.cost_table_id").alias("cost_table_id"),
    )
    x = items.join(_codes(src), "procedure_id", "left")
    x = attach_unit_values(x, src.unit_values, as_of, "open", kinds=("fee", "cost"))
    rate = cents(F.col("fee_qty") * F.col("fee_value") + F.col("cost_qty") * F.col("cost_value"))
    return x.withColumn("rate", rate)


def traced_packages(src: Sources, as_of) -> DataFrame:
    """Tier 3: one rate per package item, see ``priced_package_items``."""
    items = priced_package_items(packages_in_force(src, as_of), src, as_of)
    return as_candidates(_dealt(items, src), TIER_PACKAGE, F.col("rate"))


def package_rates(src: Sources, as_of) -> DataFrame:
    """Tier 3 rates; see ``traced_packages``."""
    return _rates(traced_packages(src, as_of)).drop(SHARE)


def _traced_items_base(src: Sources, as_of) -> DataFrame:
    """Tier 4 before the consultation fallback.

    Missing unit values count as 1 and missing percentages as 100; the
    occupation is kept for the consultation code only, with the contract's
    age limit.
    """
    c = _contracts(src, TIER_ITEM).filter(has_start("valid_from") & open_ended("valid_to"))
    c = _dealt(_of_eligible(c.join(_codes(src), "procedure_id", "inner"), src, "tier1", as_of), src)
    c = attach_unit_values(c, src.unit_values, as_of, "not_expired")
    rate = component_sum(
        *[
            component(
                F.col(f"{k}_qty"),
                F.coalesce(F.col(f"{k}_value"), ONE()),
                F.coalesce(F.col(f"{k}_pct"), HUNDRED()),
            )
            for k in KINDS
        ]
    )
    occupation = F.when(F.col("procedure_code") == CONSULTATION_CODE, F.col("occupation"))
    return as_candidates(
        c, TIER_ITEM, rate, occupation=occupation.cast("string"), max_age=F.col("max_age")
    )


def item_rates_base(src: Sources, as_of) -> DataFrame:
    """Tier 4 rates before the consultation fallback: the candidate shape without ``age_band``."""
    return _rates(_traced_items_base(src, as_of)).drop("age_band", SHARE)


def active_specialties(src: Sources, as_of, policy: str = "specialties") -> DataFrame:
    """Current clinical specialties of each eligible provider, names as stored."""
    links = _unexpired(src.provider_specialties.filter(excluding("specialty", EXCLUDED_SPECIALTIES)), as_of)
    return distinct_rows(_of_eligible(links, src, policy, as_of), "provider_id", "specialty")


def needs_specialty() -> Column:
    """A consultation without an occupation, which is priced per specialty of the provider."""
    return (F.col("procedure_code") == CONSULTATION_CODE) & is_blank("occupation")


def _with_fallback(base: DataFrame, src: Sources, as_of) -> DataFrame:
    """Consultations without an occupation become one row per active
    specialty of the provider (a provider without one loses the row).

    One conditional left join replaces the three-way union: rows that need
    the fallback pick up specialties, the others pass with no partner.
    """
    base = base.withColumn("__needs", needs_specialty())
    consultation = share_of(src.crowded_providers, code_bin(F.lit(CONSULTATION_CODE)))
    spec = active_specialties(src, as_of).withColumn("__sp_share", consultation).withColumnsRenamed(
        {"provider_id": "__sp_provider", "specialty": "__specialty", HELD: "__specialty_at"}
    )
    match = (base["provider_id"] == spec["__sp_provider"]) & base["__needs"]
    if SHARE in base.columns:
        # Specialties go to where the consultations of their provider are.
        match = match & (base[SHARE] == spec["__sp_share"])
    joined = base.join(spec, match, "left").filter(~F.col("__needs") | F.col("__specialty").isNotNull())
    if HELD in base.columns:
        both = F.col(HELD).bitwiseAND(F.col("__specialty_at"))
        joined = joined.withColumn(HELD, F.when(F.col("__needs"), both).otherwise(F.col(HELD))).filter(F.col(HELD) != 0)
    return joined.withColumn(
        "occupation", F.when(F.col("__needs"), F.col("__specialty")).otherwise(F.col("occupation"))
    ).withColumn("age_band", age_band("max_age"))


def traced_items(src: Sources, as_of) -> DataFrame:
    """Tier 4 with its lineage and the consultation fallback."""
    return pick(_with_fallback(_traced_items_base(src, as_of), src, as_of), *CANDIDATE_COLUMNS, *LINEAGE)


def item_rates(src: Sources, as_of) -> DataFrame:
    """Tier 4 rates.  Rows that the fallback makes equal are kept."""
    return _dealt_items(src, as_of).drop(SHARE)


def _dealt_items(src: Sources, as_of) -> DataFrame:
    base = _rates(_traced_items_base(src, as_of)).drop("age_band")
    return pick(_with_fallback(base, src, as_of), *CANDIDATE_COLUMNS)


def traced_ranges(src: Sources, as_of) -> DataFrame:
    """Tier 5: generic price list by code range, no regime.

    Only open contracts, open list items, active procedures and strictly open
    unit versions count; a missing unit value counts as 1.
    """
    c = _of_eligible(_contracts(src, TIER_RANGE).filter(open_ended("valid_to")), src, "tier5", as_of)
    c = _dealt_ranges(pick(c, *RANGE_COLUMNS), src)
    items = item_side(priced_items(src.price_list_items, src.procedures)).filter(
        F.col("item_valid_to").isNull() & (F.col("inactive") == "N")
    )
    x = expand_code_ranges(_with_unit_prices(attach_unit_values(c, src.unit_values, as_of, "open")), items, src.procedures)
    return as_candidates(x, TIER_RANGE, _listed_price())


def range_rates(src: Sources, as_of) -> DataFrame:
    """Tier 5 rates; see ``traced_ranges``."""
    return _rates(traced_ranges(src, as_of)).drop(SHARE)


def candidate_rates(src: Sources, as_of) -> DataFrame:
    """All five tiers appended, each with its own multiplicity."""
    return dealt_candidates(src, as_of).drop(SHARE)


def dealt_candidates(src: Sources, as_of, pairs: DataFrame | None = None) -> DataFrame:
    """The candidate rates with the share of their provider, if any provider is crowded.

    With ``pairs`` of provider_id and procedure_code, only their rates.  The others are left
    out where they arise, before rates are made distinct.

    The tiers of distinct rates are made distinct together: their priorities keep
    them apart, and one step holds less memory than four.
    """
    tiers = traced_regime_items, traced_regime_ranges, traced_packages, traced_ranges
    traced, items = reduce(DataFrame.unionByName, [job(src, as_of) for job in tiers]), _dealt_items(src, as_of)
    if pairs is not None:
        # The pairs of a partition are few beside its rates, which a hash join need not sort.
        wanted = pairs.hint("shuffle_hash")
        traced, items = (keep_pairs(df, wanted, "provider_id", "procedure_code") for df in (traced, items))
    return _rates(traced).unionByName(items)


def traced_candidates(src: Sources, as_of) -> DataFrame:
    """Every source of every candidate rate, with its lineage."""
    tiers = traced_regime_items, traced_regime_ranges, traced_packages, traced_items, traced_ranges
    return reduce(DataFrame.unionByName, [job(src, as_of) for job in tiers])
