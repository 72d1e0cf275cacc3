"""Report queries over the resolved rates and the billing summary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.config import CONSULTATION_CODE, HAS_PRODUCTION, NO_PRODUCTION
from ratebook.functions.claims import window_months
from ratebook.operators.dealing import SHARE, keys_of
from ratebook.operators.joins import join_null_safe
from ratebook.operators.materialize import materialize
from ratebook.operators.resolve import RATE_KEY
from ratebook.operators.stats import exact_mean, network_stats, provider_means, rate_sums
from ratebook.plans.billing import billed_providers
from ratebook.plans.measures import BY, network_kpis, segment_rates

AMOUNT = "decimal(28,2)"


def _state_of(providers: DataFrame) -> DataFrame:
    return providers.select("provider_id", "state")


def _zero_amount():
    return F.lit(0).cast(AMOUNT)


def rate_by_state(rates: DataFrame, providers: DataFrame) -> DataFrame:
    """Mean rate per provider state, row- and provider-weighted.

    Rates are reduced to one row per provider first; the state lookup then
    joins provider totals, never rate rows.
    """
    pm = provider_means(rates, [])
    with_state = pm.join(_state_of(providers), "provider_id", "left")
    st = network_stats(with_state, ["state"])
    return st.select(
        "state",
        F.col("row_mean").cast("double").alias("negotiated_rate"),
        F.col("network_mean").cast("double").alias("network_mean"),
        "providers",
    )


def rate_by_regime(rates: DataFrame) -> DataFrame:
    return segment_rates(rates, ["regime"]).drop("rate_rows")


def rate_by_negotiation_type(rates: DataFrame) -> DataFrame:
    return segment_rates(rates, ["negotiation_type"])


def rate_by_specialty(rates: DataFrame, specialties: DataFrame) -> DataFrame:
    """Rates attached to every active specialty of their provider.

    Provider totals are computed before the specialty fan-out, so a provider
    with many specialties multiplies one row each, not all its rates.
    """
    pm = provider_means(rates, [])
    fanned = pm.join(specialties.select("provider_id", "specialty"), "provider_id", "inner")
    st = network_stats(fanned, ["specialty"])
    return st.select(
        "specialty",
        F.col("row_mean").cast("double").alias("negotiated_rate"),
        F.col("network_mean").cast("double").alias("network_mean"),
        "providers",
    )


def consultation_rates_by_occupation(rates: DataFrame) -> DataFrame:
    cons = rates.filter(F.col("procedure_code") == CONSULTATION_CODE)
    st = network_stats(provider_means(cons, ["occupation_norm"]), ["occupation_norm"])
    return st.select(
        "occupation_norm", "providers",
        F.col("network_mean").cast("double").alias("network_mean"),
        F.col("network_min").cast("double").alias("network_min"),
        F.col("network_max").cast("double").alias("network_max"),
    )


def state_procedure_kpis(rates: DataFrame, providers: DataFrame) -> DataFrame:
    pm = provider_means(rates, BY).join(_state_of(providers), "provider_id", "left")
    st = network_stats(pm, ["state", "procedure_code"])
    return st.select(
        "state", "procedure_code", "providers",
        F.col("network_mean").cast("double").alias("network_mean"),
        F.col("network_min").cast("double").alias("network_min"),
        F.col("network_max").cast("double").alias("network_max"),
    )


def network_kpis_rollup(rates: DataFrame, providers: DataFrame) -> DataFrame:
    """Network measures per procedure for each provider state and network-wide.

    Both levels come from one provider-mean plan grouped two ways; the
    state-level cards equal slice_model for that single state.
    """
    rates = materialize(rates)
    with_state = rates.join(_state_of(providers), "provider_id", "left")
    per_state = network_kpis(with_state, providers, ["state", "procedure_code"])
    overall = network_kpis(rates, providers).withColumn("state", F.lit("ALL"))
    return per_state.unionByName(overall.select(*per_state.columns))


def rate_vs_volume(rates: DataFrame, billing: DataFrame) -> DataFrame:
    pm = provider_means(rates, [])
    vol = billing.groupBy("provider_id").agg(
        F.sum("paid_qty").alias("visits"), F.sum("paid_amount").alias("paid")
    )
    return pm.join(vol, "provider_id", "left").select(
        "provider_id",
        F.col("provider_mean").cast("double").alias("mean_rate"),
        "rate_rows",
        F.coalesce(F.col("visits"), _zero_amount()).cast(AMOUNT).alias("visits"),
        F.coalesce(F.col("paid"), _zero_amount()).cast(AMOUNT).alias("paid"),
    )


def monthly_volume(spark: SparkSession, billing: DataFrame, as_of: datetime) -> DataFrame:
    """Paid volume of each of the twelve closed months; empty months are 0."""
    months = spark.createDataFrame(window_months(as_of), "year int, month int")
    sums = billing.groupBy("year", "month").agg(
        F.sum("paid_qty").alias("visits"), F.sum("paid_amount").alias("paid")
    )
    return (
        months.join(sums, ["year", "month"], "left")
        .select(
            "year", "month",
            F.coalesce(F.col("visits"), _zero_amount()).cast(AMOUNT).alias("visits"),
            F.coalesce(F.col("paid"), _zero_amount()).cast(AMOUNT).alias("paid"),
        )
        .orderBy("year", "month")
    )


def top_providers(rates: DataFrame, billing: DataFrame, providers: DataFrame, k: int = 10) -> DataFrame:
    """The k providers paid most (ties by id), with volume and mean rate.

    ``orderBy().limit()`` runs as a distributed top-k: each task keeps its k
    best rows and only those reach the final merge.
    """
    totals = (
        billing.filter(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.sum("paid_amount").alias("paid"), F.sum("paid_qty").alias("visits"))
    )
    top = totals.orderBy(F.col("paid").desc(), F.col("provider_id").asc()).limit(k)
    means = provider_means(rates, []).select("provider_id", "provider_mean")
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("paid").desc(), F.col("provider_id").asc())),
    )
    return (
        ranked.join(providers.select("provider_id", "provider_name"), "provider_id", "left")
        .join(means, "provider_id", "left")
        .select(
            F.col("rank").cast("int").alias("rank"), "provider_id", "provider_name",
            F.col("paid").cast(AMOUNT).alias("paid"),
            F.col("visits").cast(AMOUNT).alias("visits"),
            F.col("provider_mean").cast("double").alias("mean_rate"),
        )
    )


def dim_production(providers: DataFrame, billing: DataFrame) -> DataFrame:
    billed = billed_providers(billing).withColumn("__billed", F.lit(True))
    return providers.select("provider_id").join(billed, "provider_id", "left").select(
        "provider_id",
        F.when(F.col("__billed"), HAS_PRODUCTION).otherwise(NO_PRODUCTION).alias("has_production"),
    )


def production_share(rates: DataFrame, billing: DataFrame) -> DataFrame:
    priced = rates.select("provider_id").distinct()
    billed = billed_providers(billing).withColumn("__billed", F.lit(True))
    flagged = priced.join(billed, "provider_id", "left").select(
        F.when(F.col("__billed"), HAS_PRODUCTION).otherwise(NO_PRODUCTION).alias("has_production")
    )
    counts = flagged.groupBy("has_production").agg(F.count(F.lit(1)).alias("providers"))
    # At most two rows remain, so a whole-table window over them is free.
    total = F.sum("providers").over(Window.partitionBy())
    return counts.select(
        "has_production", "providers", (F.col("providers").cast("double") / total.cast("double")).alias("share")
    )


def rate_with_production(rates: DataFrame, billing: DataFrame, produced: bool = True) -> DataFrame:
    """Row-weighted mean rate per procedure over providers with (or without)
    billed activity in the window."""
    how = "left_semi" if produced else "left_anti"
    sel = rates.join(billed_providers(billing), "provider_id", how)
    name = "rate_with_production" if produced else "rate_without_production"
    return sel.groupBy("procedure_code").agg(F.avg("rate").cast("double").alias(name))


def total_visits(billing: DataFrame) -> DataFrame:
    return billing.groupBy("procedure_code").agg(
        F.sum("paid_qty").cast(AMOUNT).alias("total_visits")
    )


def total_paid(billing: DataFrame) -> DataFrame:
    return billing.groupBy("procedure_code").agg(
        F.sum("paid_amount").cast(AMOUNT).alias("total_paid")
    )


def age_band_mix(billing: DataFrame) -> DataFrame:
    out = billing.groupBy("procedure_code").agg(
        F.coalesce(F.sum(F.when(F.col("age_band") == "PED", F.col("paid_qty"))), _zero_amount())
        .cast(AMOUNT).alias("ped_qty"),
        F.coalesce(F.sum(F.when(F.col("age_band") == "ADULTO", F.col("paid_qty"))), _zero_amount())
        .cast(AMOUNT).alias("adult_qty"),
    )
    total = F.col("ped_qty") + F.col("adult_qty")
    return out.withColumn(
        "ped_share", F.when(total != 0, F.col("ped_qty").cast("double") / total.cast("double"))
    )


def monthly_paid_by_regime(billing: DataFrame) -> DataFrame:
    return billing.groupBy("year", "month", "regime").agg(
        F.sum("paid_qty").cast(AMOUNT).alias("paid_qty"),
        F.sum("paid_amount").cast(AMOUNT).alias("paid_amount"),
        F.countDistinct("provider_id").alias("providers"),
    )


def provider_concentration(billing: DataFrame) -> DataFrame:
    """Provider shares of each procedure's paid amount: count, top share and
    the Herfindahl index.  Provider totals are small per procedure, and the
    shares are computed against a per-procedure total joined back on the key.
    """
    per_provider = (
        billing.groupBy("procedure_code", "provider_id")
        .agg(F.sum("paid_amount").alias("__paid"))
        .filter(F.col("__paid") > 0)
    )
    totals = per_provider.groupBy("procedure_code").agg(F.sum("__paid").alias("__total"))
    shares = join_null_safe(per_provider, totals, ["procedure_code"], "inner").withColumn(
        "__share", F.col("__paid").cast("double") / F.col("__total").cast("double")
    )
    return shares.groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("providers"),
        F.max("__share").alias("top_share"),
        F.sum(F.col("__share") * F.col("__share")).alias("hhi"),
    )


def renegotiation_targets(rates: DataFrame, billing: DataFrame) -> DataFrame:
    """Providers priced above the network mean for procedures they bill."""
    pm = materialize(provider_means(rates, BY))
    st = network_stats(pm, BY)
    beside = join_null_safe(pm, st.select("procedure_code", "network_mean"), BY, "inner").filter(
        F.col("provider_mean") > F.col("network_mean")
    )
    visits = billing.groupBy("procedure_code", "provider_id").agg(F.sum("paid_qty").alias("visits"))
    joined = join_null_safe(beside, visits, ["procedure_code", "provider_id"], "inner").filter(
        F.col("visits") > 0
    )
    excess = (F.col("provider_mean") - F.col("network_mean")).cast("double") * F.col("visits").cast("double")
    return joined.select(
        "procedure_code", "provider_id",
        F.col("provider_mean").cast("double").alias("provider_rate"),
        F.col("network_mean").cast("double").alias("network_mean"),
        F.col("visits").cast(AMOUNT).alias("visits"),
        excess.alias("excess"),
    )


def ambiguous_rate_keys(rates: DataFrame) -> DataFrame:
    key = ["provider_id", "procedure_code", "occupation_norm", "age_band"]
    return (
        rates.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("rate").alias("distinct_rates"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
            F.min("min_priority").alias("min_priority"),
        )
        .filter(F.col("rows") > 1)
    )


def tier_coverage(spark: SparkSession, candidates: DataFrame, rates: DataFrame) -> DataFrame:
    tiers = spark.createDataFrame([(p,) for p in range(1, 6)], "priority int")
    cand = candidates.groupBy("priority").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.sum(F.col("rate").isNull().cast("long")).alias("null_rates"),
    )
    win = rates.groupBy(F.col("min_priority").alias("priority")).agg(
        F.count(F.lit(1)).alias("winners"),
        F.countDistinct("provider_id").alias("winning_providers"),
    )
    out = tiers.join(cand, "priority", "left").join(win, "priority", "left")
    return out.select(
        "priority",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("candidates", "null_rates", "winners", "winning_providers")],
    )


def link_facts(rates: DataFrame, billing_norm: DataFrame) -> DataFrame:
    """Billed volume beside the negotiated rate on the rate key.

    Both sides are aggregated to the key first, so the full join matches at
    most one row per side and never multiplies amounts.  NULL key parts
    match each other.
    """
    key = ["provider_id", "procedure_code", "occupation_norm", "age_band"]
    rate_side = rates.groupBy(*keys_of(rates, *key)).agg(
        exact_mean(F.sum("rate"), F.count(F.lit(1))).cast("decimal(18,6)").alias("mean_rate"),
        F.count(F.lit(1)).alias("rate_rows"),
    ).drop(SHARE).withColumn("__r", F.lit(True))
    bill_side = billing_norm.groupBy(*key).agg(
        F.sum("paid_qty").cast(AMOUNT).alias("paid_qty"),
        F.sum("paid_amount").cast(AMOUNT).alias("paid_amount"),
    ).withColumn("__b", F.lit(True))
    joined = join_null_safe(rate_side, bill_side, key, "full")
    status = (
        F.when(F.col("__r") & F.col("__b"), "BOTH")
        .when(F.col("__r"), "RATE_ONLY")
        .otherwise("BILLING_ONLY")
    )
    return joined.select(*key, "mean_rate", "rate_rows", "paid_qty", "paid_amount",
                         status.alias("match_status"))


def billing_link_causes(rates: DataFrame, billing_norm: DataFrame, contracts: DataFrame) -> DataFrame:
    """Why billed activity finds no rate on its rate key, and the mean rate that comes nearest.

    ``cause`` is the first that holds: the provider has no contract, no rate at
    all or none for the procedure; else rates exist for the other age band, for
    another occupation, or both differ.  Rates and unmatched billing meet within
    provider and procedure, in one shuffle, so amounts are never multiplied.
    """
    rates = materialize(rates)
    unmatched = link_facts(rates, billing_norm).filter(F.col("match_status") == "BILLING_ONLY")
    together = rate_sums(rates, RATE_KEY).unionByName(
        unmatched.select(*RATE_KEY, "paid_qty", "paid_amount", F.lit(True).alias("__unmatched")),
        allowMissingColumns=True,
    )
    # An unmatched key has no rates itself, so what its groups hold lies beside it.
    groups = {
        "BOTH": ["provider_id", "procedure_code"],
        "AGE_BAND": ["provider_id", "procedure_code", "occupation_norm"],
        "OCCUPATION": ["provider_id", "procedure_code", "age_band"],
    }
    for cause, group in groups.items():
        w = Window.partitionBy(*group)
        together = together.withColumns({
            f"__sum_{cause}": F.sum("rate_sum").over(w), f"__rows_{cause}": F.sum("rate_rows").over(w)
        })
    priced = rates.select("provider_id", F.lit(True).alias("__priced")).distinct()
    contracted = contracts.select("provider_id", F.lit(True).alias("__contracted")).distinct()
    found = together.filter("__unmatched").join(priced, "provider_id", "left").join(contracted, "provider_id", "left")
    cause = F.when(F.col("__contracted").isNull(), "NO_CONTRACT").when(F.col("__priced").isNull(), "NO_RATE")
    cause = cause.when(F.col("__rows_BOTH").isNull(), "PROCEDURE")
    nearest = F.lit(None)
    for name in ("AGE_BAND", "OCCUPATION", "BOTH"):
        cause = cause.when(F.col(f"__rows_{name}").isNotNull(), name)
        nearest = F.coalesce(nearest, exact_mean(F.col(f"__sum_{name}"), F.col(f"__rows_{name}")))
    return found.select(
        *RATE_KEY, "paid_qty", "paid_amount", cause.alias("cause"), nearest.cast("decimal(18,6)").alias("nearest_rate")
    )


def billed_vs_negotiated(link: DataFrame) -> DataFrame:
    both = link.filter(F.col("match_status") == "BOTH")
    out = both.groupBy("provider_id", "procedure_code").agg(
        F.sum("paid_qty").cast("decimal(38,2)").alias("paid_qty"),
        F.sum("paid_amount").cast("decimal(38,2)").alias("paid_amount"),
        F.avg("mean_rate").cast("double").alias("negotiated"),
    )
    unit = F.when(F.col("paid_qty") != 0, F.col("paid_amount").cast("double") / F.col("paid_qty").cast("double"))
    return out.withColumn("unit_paid", unit).withColumn(
        "gap", F.col("unit_paid") - F.col("negotiated")
    ).select("provider_id", "procedure_code", "paid_qty", "paid_amount", "unit_paid",
             "negotiated", "gap")


def unpriced_billing(link: DataFrame) -> DataFrame:
    billed = link.filter(F.col("match_status") != "RATE_ONLY")
    only = F.col("match_status") == "BILLING_ONLY"
    out = billed.groupBy("provider_id").agg(
        F.sum(only.cast("long")).alias("unmatched_keys"),
        F.coalesce(F.sum(F.when(only, F.col("paid_amount"))), _zero_amount()).cast(AMOUNT)
        .alias("unmatched_paid"),
        F.sum("paid_amount").cast(AMOUNT).alias("total_paid"),
    ).filter(F.col("unmatched_keys") > 0)
    share = F.when(
        F.col("total_paid") != 0, F.col("unmatched_paid").cast("double") / F.col("total_paid").cast("double")
    )
    return out.withColumn("unmatched_share", share)
