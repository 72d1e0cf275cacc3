"""Dimensions, lookups and audits of the contract side."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.config import TIER_RANGE, TIER_REGIME_RANGE
from ratebook.functions.validity import not_expired, ts
from ratebook.operators.joins import join_null_safe
from ratebook.operators.occupation import occupation_forms
from ratebook.operators.ranges import expand_code_ranges as range_join
from ratebook.operators.ranges import item_side, priced_items
from ratebook.operators.resolve import RATE_KEY
from ratebook.operators.stats import provider_means
from ratebook.plans.rates import resolved_rates, single_rates
from ratebook.sources.tables import Sources


def dim_providers(src: Sources) -> DataFrame:
    return src.providers.select(
        "provider_id", "tax_id", "provider_name", "state", "city", "legal_type",
        F.col("category_name").alias("category"),
    )


def dim_procedures(src: Sources) -> DataFrame:
    return src.procedures.select("procedure_id", "procedure_code", "description")


def dim_calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day between ``start`` and ``end`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    return days.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month")
    )


def normalize_occupation(src: Sources) -> DataFrame:
    return occupation_forms(src.rate_contracts, src.claim_lines, src.occupation_map)


def expand_code_ranges(src: Sources) -> DataFrame:
    """Range contracts of tiers 2 and 5 expanded to the list items in range,
    with no date or eligibility filter.  Repeats are removed on both sides
    before the join, so that its pairs are distinct."""
    contracts = src.once("rate_contracts", F.col("tier").isin(TIER_REGIME_RANGE, TIER_RANGE))
    items = item_side(priced_items(src.once("price_list_items"), src.procedures))
    return range_join(contracts, items, src.procedures).select("contract_id", "item_id", "procedure_code")


def contract_expiry_watch(src: Sources, as_of: datetime, horizon_days: int = 90) -> DataFrame:
    """Contracts ending after ``as_of`` and within ``horizon_days``."""
    until = as_of + timedelta(days=horizon_days)
    contracts = (
        src.once("rate_contracts")
        .filter((F.col("valid_to") > ts(as_of)) & (F.col("valid_to") <= ts(until)))
        .select("contract_id", "tier", "provider_id", "valid_to")
    )
    names = src.providers.select("provider_id", "provider_name")
    return contracts.join(names, "provider_id", "left").select(
        "contract_id", "tier", "provider_id", "provider_name", "valid_to",
        F.datediff(F.to_date("valid_to"), F.lit(as_of.date())).cast("int").alias("days_left"),
    )


def unit_value_status(src: Sources, as_of: datetime) -> DataFrame:
    """For each contract of tiers 1, 2, 4 and 5 and each unit kind, whether a
    current unit value exists.  Versions are counted per (table, kind) once,
    a catalogue-sized aggregate, and joined to the contracts."""
    contracts = (
        src.once("rate_contracts")
        .filter(F.col("tier").isin(1, 2, 4, 5))
        .select(
            "contract_id",
            F.explode(
                F.array(
                    F.struct(F.lit("FEE").alias("unit_kind"), F.col("fee_table_id").alias("table_id")),
                    F.struct(F.lit("COST").alias("unit_kind"), F.col("cost_table_id").alias("table_id")),
                    F.struct(F.lit("FILM").alias("unit_kind"), F.col("film_table_id").alias("table_id")),
                )
            ).alias("u"),
        )
        .select("contract_id", "u.unit_kind", "u.table_id")
    )
    versions = src.unit_values.groupBy("table_id", "unit_kind").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(not_expired("valid_to", as_of).cast("long")).alias("current"),
    )
    headers = src.unit_tables.select("table_id").distinct().withColumn("__known", F.lit(True))
    out = contracts.join(versions, ["table_id", "unit_kind"], "left").join(
        headers, "table_id", "left"
    )
    versions_n = F.coalesce(F.col("versions"), F.lit(0)).cast("long")
    current_n = F.coalesce(F.col("current"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("table_id").isNull() | F.col("__known").isNull(), "NO_TABLE")
        .when(versions_n == 0, "NO_VERSIONS")
        .when(current_n == 0, "ALL_EXPIRED")
        .otherwise("CURRENT")
    )
    return out.select(
        "contract_id", "unit_kind", versions_n.alias("versions"), current_n.alias("current"),
        status.alias("status"),
    )


def rate_drift(src: Sources, from_ts: datetime, to_ts: datetime) -> DataFrame:
    """Rate keys added, removed or changed (rate or tier) between two instants."""
    old = single_rates(resolved_rates(src, from_ts)).select(
        *RATE_KEY, F.col("rate").alias("old_rate"), F.col("min_priority").alias("old_priority"),
        F.lit(True).alias("__old"),
    )
    new = single_rates(resolved_rates(src, to_ts)).select(
        *RATE_KEY, F.col("rate").alias("new_rate"), F.col("min_priority").alias("new_priority"),
        F.lit(True).alias("__new"),
    )
    joined = join_null_safe(old, new, RATE_KEY, "full")
    change = (
        F.when(F.col("__old").isNull(), "ADDED")
        .when(F.col("__new").isNull(), "REMOVED")
        .when(
            (F.col("old_rate") != F.col("new_rate"))
            | (F.col("old_priority") != F.col("new_priority")),
            "CHANGED",
        )
    )
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *RATE_KEY, "old_rate", "new_rate", "old_priority", "new_priority", "change"
    )


def approx_network_median(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of provider means per procedure from a mergeable
    quantile sketch: bounded memory per group, partial aggregation."""
    pm = provider_means(rates, ["procedure_code"])
    return pm.groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("providers"),
        F.percentile_approx(F.col("provider_mean").cast("double"), 0.5, accuracy)
        .alias("approx_median"),
    )


def approx_rate_deciles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    pm = provider_means(rates, ["procedure_code"])
    probs = [d / 10 for d in range(1, 10)]
    sketch = pm.groupBy("procedure_code").agg(
        F.percentile_approx(F.col("provider_mean").cast("double"), probs, accuracy).alias("__q")
    )
    return sketch.select(
        "procedure_code", F.posexplode("__q").alias("__pos", "value")
    ).select("procedure_code", (F.col("__pos") + 1).cast("int").alias("decile"), "value")
