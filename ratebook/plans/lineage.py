"""Where rates come from, and what becomes of each contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.config import (
    TIER_ITEM,
    TIER_PACKAGE,
    TIER_RANGE,
    TIER_REGIME_ITEM,
    TIER_REGIME_RANGE,
    TIERS,
)
from ratebook.functions.validity import has_start, not_expired, open_ended
from ratebook.operators.dealing import SHARE, keys_of
from ratebook.operators.eligibility import eligibility_flags
from ratebook.operators.instants import distinct_rows
from ratebook.operators.occupation import normalize_occupation
from ratebook.operators.ranges import expand_code_ranges, item_side, priced_items
from ratebook.operators.resolve import RATE_KEY
from ratebook.operators.unit_values import attach_unit_values
from ratebook.plans.rates import winning_candidates
from ratebook.plans.tiers import LINEAGE, active_specialties, needs_specialty, traced_candidates
from ratebook.sources.tables import Sources

# The eligibility policy that each tier asks of its providers.
TIER_POLICIES = {
    TIER_REGIME_ITEM: "tier1", TIER_REGIME_RANGE: "tier1", TIER_PACKAGE: "tier3",
    TIER_ITEM: "tier1", TIER_RANGE: "tier5",
}


def rate_key_lineage(src: Sources, as_of) -> DataFrame:
    """For each applicable rate every contract, price-list item and set of
    unit-value versions that leads to it.

    The candidates keep their lineage through the resolution, so the distinct
    values of the columns shared with the resolved rates are those rates.
    Sources of tiers that lose a key are left out.
    """
    winners = winning_candidates(traced_candidates(src, as_of), src.occupation_map)
    return distinct_rows(
        winners, "provider_id", "procedure_code", "occupation", "occupation_norm", "age_band", "regime",
        "min_priority", "rate", *LINEAGE,
    ).drop(SHARE)


def _key_counts(src: Sources, as_of) -> DataFrame:
    """Rate keys that each contract prices, and those for which its tier wins."""
    priced = traced_candidates(src, as_of).filter(F.col("rate").isNotNull())
    normed = normalize_occupation(priced, src.occupation_map)
    best = F.min("priority").over(Window.partitionBy(*keys_of(normed, *RATE_KEY)))
    # The distinct rows are partitioned by the rate key already, so only the counts are shuffled.
    keys = distinct_rows(normed.withColumn("__wins", F.col("priority") == best), "contract_id", *RATE_KEY, "__wins")
    return keys.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("rate_keys"), F.sum(F.col("__wins").cast("long")).alias("winning_keys")
    )


def _with_units(src: Sources, as_of) -> DataFrame:
    """Contracts that the unit-value lookup of their tier leaves at least one row of."""
    def of(*tiers: int) -> DataFrame:
        return src.rate_contracts.filter(F.col("tier").isin(*tiers))

    units = src.unit_values
    items = of(TIER_PACKAGE).select("contract_id", F.explode_outer("package_items").alias("i")).select(
        "contract_id", "i.fee_table_id", "i.cost_table_id"
    )
    kept = (
        attach_unit_values(of(TIER_REGIME_ITEM, TIER_ITEM), units, as_of, "not_expired"),
        attach_unit_values(of(TIER_REGIME_RANGE), units, as_of, "not_expired", unit_tables=src.unit_tables),
        attach_unit_values(items, units, as_of, "open", kinds=("fee", "cost")),
        attach_unit_values(of(TIER_RANGE), units, as_of, "open"),
    )
    ids = [df.select("contract_id") for df in kept]
    return ids[0].union(ids[1]).union(ids[2]).union(ids[3]).distinct().withColumn("__units", F.lit(True))


def _met_ranges(src: Sources) -> DataFrame:
    """Distinct code ranges that meet an item of their price list, and whether one is open and active."""
    ranges = src.rate_contracts.filter(F.col("tier").isin(TIER_REGIME_RANGE, TIER_RANGE)).select(
        "price_list_id", "code_from", "code_to"
    ).distinct()
    items = item_side(priced_items(src.price_list_items, src.procedures))
    usable = F.col("item_valid_to").isNull() & (F.col("inactive") == "N")
    return expand_code_ranges(ranges, items, src.procedures).groupBy("price_list_id", "code_from", "code_to").agg(
        F.lit(True).alias("__met"), F.max(F.coalesce(usable, F.lit(False))).alias("__met_active")
    )


def _by_tier(tests: dict[int, Column]) -> Column:
    """The test of a contract's own tier; a tier without one passes."""
    out = F.when(F.lit(False), F.lit(True))
    for tier, test in tests.items():
        out = out.when(F.col("tier") == tier, F.coalesce(test, F.lit(False)))
    return out.otherwise(F.lit(True))


def contract_outcomes(src: Sources, as_of) -> DataFrame:
    """One row per contract: how many rate keys it prices, for how many of them
    its tier is the one that applies, and what became of it.

    ``outcome`` names the first test that the contract fails (TIER, DATES,
    PROVIDER, PROCEDURE, UNIT_VALUES, SPECIALTY), else NO_RATE, OVERRIDDEN by a
    more specific tier, or APPLIES.  Each test is a flag joined to the contract
    instead of a filter, so no contract is lost; the flags come from the
    operators that the pricing itself uses.
    """
    contracts = src.once("rate_contracts").select(
        "contract_id", "tier", "provider_id", "procedure_id", "occupation", "price_list_id",
        "code_from", "code_to", "valid_from", "valid_to",
    )
    policies = sorted(set(TIER_POLICIES.values()))
    eligible = eligibility_flags(src.providers, src.provider_holds, as_of).select("provider_id", *policies)
    clinical = active_specialties(src, as_of).select("provider_id").distinct().withColumn("__clinical", F.lit(True))
    flagged = (
        contracts.join(eligible, "provider_id", "left")
        .join(clinical, "provider_id", "left")
        .join(src.procedures.select("procedure_id", "procedure_code"), "procedure_id", "left")
        .join(_met_ranges(src), ["price_list_id", "code_from", "code_to"], "left")
        .join(_with_units(src, as_of), "contract_id", "left")
        .join(_key_counts(src, as_of), "contract_id", "left")
    )
    until, started = not_expired("valid_to", as_of), has_start("valid_from")
    dates = _by_tier({
        TIER_REGIME_ITEM: started & until, TIER_REGIME_RANGE: started & until, TIER_PACKAGE: started & until,
        TIER_ITEM: started & open_ended("valid_to"), TIER_RANGE: open_ended("valid_to"),
    })
    known = F.col("procedure_code").isNotNull()
    procedure = _by_tier({
        TIER_REGIME_ITEM: known, TIER_ITEM: known,
        TIER_REGIME_RANGE: F.col("__met"), TIER_RANGE: F.col("__met_active"),
    })
    specialty = _by_tier({TIER_ITEM: ~needs_specialty() | F.col("__clinical").isNotNull()})
    rate_keys, winning_keys = (F.coalesce(c, F.lit(0)).cast("long") for c in ("rate_keys", "winning_keys"))
    outcome = (
        F.when(~F.col("tier").isin(*TIERS), "TIER")
        .when(~dates, "DATES")
        .when(~_by_tier({tier: F.col(policy) for tier, policy in TIER_POLICIES.items()}), "PROVIDER")
        .when(~procedure, "PROCEDURE")
        .when(F.col("__units").isNull(), "UNIT_VALUES")
        .when(~specialty, "SPECIALTY")
        .when(rate_keys == 0, "NO_RATE")
        .when(winning_keys == 0, "OVERRIDDEN")
        .otherwise("APPLIES")
    )
    return flagged.select(
        "contract_id", "tier", "provider_id", rate_keys.alias("rate_keys"), winning_keys.alias("winning_keys"),
        outcome.alias("outcome"),
    )
