"""Prices of a provider set beside those of others, or beside its own other contracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.config import ADULT_BAND, TIER_PACKAGE
from ratebook.operators.eligibility import eligible_providers
from ratebook.operators.joins import join_null_safe
from ratebook.operators.materialize import materialize
from ratebook.operators.ranking import count_below
from ratebook.operators.stats import exact_mean, network_stats, provider_means, with_network_mean
from ratebook.plans.measures import BY, provider_rates
from ratebook.plans.rates import resolve
from ratebook.plans.tiers import dealt_candidates, packages_in_force, priced_package_items
from ratebook.sources.tables import Sources

PAIR = ["provider_id", "procedure_code"]
AMOUNT = "decimal(28,2)"
TOTAL = "decimal(28,6)"


def package_vs_itemised(src: Sources, as_of: datetime) -> DataFrame:
    """What each package in force costs beside its items at the provider's other contracts.

    An element of a package is compared when both prices exist: the mean of
    its package rates and the mean rate that would apply to adults without an
    occupation if there were no packages.  ``difference`` is positive when the
    package costs more.  Other packages of the provider play no part.
    """
    once = src.with_table("rate_contracts", src.once("rate_contracts", F.col("tier") == TIER_PACKAGE))
    packages = packages_in_force(once, as_of)
    priced = priced_package_items(packages, once, as_of).filter("rate is not null and procedure_code is not null")
    elements = priced.groupBy("contract_id", "position", *PAIR).agg(
        exact_mean(F.sum("rate"), F.count("rate")).cast(TOTAL).alias("package_rate")
    )
    # Only keys that some package holds are resolved.
    others = dealt_candidates(src, as_of).filter(F.col("priority") != TIER_PACKAGE)
    applicable = resolve(others.join(priced.select(*PAIR).distinct(), PAIR, "left_semi"), src.occupation_map)
    itemised = provider_rates(applicable.filter(F.col("occupation_norm").isNull() & (F.col("age_band") == ADULT_BAND)))
    totals = elements.join(itemised, PAIR).groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("compared_items"),
        F.sum("package_rate").cast(TOTAL).alias("package_total"),
        F.sum("provider_rate").cast(TOTAL).alias("itemised_total"),
    )
    return packages.join(totals, "contract_id", "left").select(
        "contract_id", "provider_id",
        F.coalesce(F.array_size("package_items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce("compared_items", F.lit(0)).alias("compared_items"),
        "package_total", "itemised_total",
        (F.col("package_total") - F.col("itemised_total")).cast(TOTAL).alias("difference"),
    )


def _places(src: Sources, as_of: datetime) -> DataFrame:
    """The place of each provider and whether it is active.

    A place is a state and city without regard to case and outer blanks.  It is named
    by the lowest provider_id there, which is shorter than the two names.
    """
    names = [F.nullif(F.upper(F.trim(c)), F.lit("")).alias(c) for c in ("state", "city")]
    located = src.providers.select("provider_id", *names)
    ids = located.dropna().groupBy("state", "city").agg(F.min("provider_id").alias("place"))
    active = eligible_providers(src.providers, src.provider_holds, "tier5", as_of).select(
        "provider_id", F.lit(True).alias("__active")
    )
    return located.join(ids, ["state", "city"], "left").drop("state", "city").join(active, "provider_id", "left")


def cheaper_nearby_providers(src: Sources, rates: DataFrame, billing: DataFrame, as_of: datetime) -> DataFrame:
    """Billed volume of each provider and procedure beside the cheapest active provider of the same city.

    Alternatives are active providers with a positive, strictly lower rate,
    whether or not they billed anything.  They are counted and the cheapest is
    found per procedure and city, so no provider meets every other, and a
    volume stays on its one row.  A provider without a state or city has none.
    """
    volume = billing.groupBy(*PAIR).agg(F.sum("paid_qty").cast(AMOUNT).alias("paid_qty")).filter("paid_qty > 0")
    # Rates lie together by provider.  With one row of volumes per provider they stay where they are.
    coded = F.col("procedure_code").isNotNull()
    volumes = volume.groupBy("provider_id").agg(
        F.map_from_entries(F.collect_list(F.when(coded, F.struct("procedure_code", "paid_qty")))).alias("__volumes"),
        F.max(F.when(~coded, F.col("paid_qty"))).alias("__uncoded"),
    )
    rated = provider_rates(rates).drop("rate_rows").join(_places(src, as_of), "provider_id", "left")
    usable = F.col("__active") & (F.col("provider_rate") > 0) & F.col("place").isNotNull()
    billed = F.when(coded, F.try_element_at("__volumes", F.col("procedure_code"))).otherwise(F.col("__uncoded"))
    rated = rated.join(volumes, "provider_id", "left").withColumns({
        "paid_qty": billed, "__usable": F.coalesce(usable, F.lit(False)),
    }).drop("__volumes", "__uncoded", "__active")
    rated = materialize(rated.filter(F.col("__usable") | F.col("paid_qty").isNotNull()))

    near = ["procedure_code", "place"]
    cheapest = rated.filter("__usable").groupBy(*near).agg(
        F.min(F.struct("provider_rate", "provider_id")).alias("__best")
    )
    counted = count_below(rated, near, "provider_rate", "__usable", "alternatives").filter("paid_qty is not null")
    found = F.col("alternatives") > 0
    beside = join_null_safe(counted, cheapest, near, "left").withColumns({
        "cheapest_provider_id": F.when(found, F.col("__best.provider_id")),
        "cheapest_rate": F.when(found, F.col("__best.provider_rate")),
    })
    # Operands of 19 and 18 digits keep all eight decimals of the product.
    dearer = (F.col("provider_rate") - F.col("cheapest_rate")).cast("decimal(18,6)")
    saving = F.coalesce(F.col("paid_qty").cast("decimal(19,2)") * dearer, F.lit(0)).cast("decimal(38,8)")
    return beside.select(
        "procedure_code", "provider_id", "paid_qty", "provider_rate", "alternatives",
        "cheapest_provider_id", "cheapest_rate", saving.alias("saving"),
    )


def provider_price_index(rates: DataFrame, billing: DataFrame) -> DataFrame:
    """One price level per provider: 100 is the network's level for the same procedures.

    Procedures weigh by the volume that the whole network billed, so providers
    with different procedures can be ranked together; ``volume_share`` says how
    much of that volume the provider's procedures stand for.
    """
    weights = billing.groupBy("procedure_code").agg(F.sum("paid_qty").cast("double").alias("weight"))
    weights = weights.filter("weight > 0")
    means = materialize(provider_means(rates, BY))
    beside = join_null_safe(with_network_mean(means, network_stats(means, BY), BY), weights, BY)
    own, network = (F.sum(F.col("weight") * F.col(c).cast("double")) for c in ("provider_mean", "network_mean"))
    sums = beside.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("procedures"), own.alias("__own"), network.alias("__network"),
        F.sum("weight").alias("__weight"),
    )
    return sums.select(
        "provider_id", "procedures",
        F.when(F.col("__network") != 0, 100 * F.col("__own") / F.col("__network")).alias("price_index"),
        (F.col("__weight") / weights.agg(F.sum("weight")).scalar()).alias("volume_share"),
    )
