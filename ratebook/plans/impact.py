"""What rates and their changes mean in money, per line, provider and procedure."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.claims import window_bounds
from ratebook.functions.validity import ts
from ratebook.operators.dealing import keys_of
from ratebook.operators.instants import HELD, MASK_BITS
from ratebook.operators.joins import join_null_safe, keep_pairs
from ratebook.operators.materialize import materialize
from ratebook.operators.ranking import median_within
from ratebook.operators.stats import SUM_TYPE, exact_mean
from ratebook.plans.billing import paid_lines
from ratebook.plans.measures import provider_rates
from ratebook.plans.rates import resolve
from ratebook.plans.tiers import dealt_candidates
from ratebook.sources.tables import Sources

PAIR = ["provider_id", "procedure_code"]
AMOUNT = "decimal(28,2)"
COST = "decimal(38,8)"
EFFECT = "decimal(28,6)"


def repricing_impact(billing: DataFrame, old_rates: DataFrame, new_rates: DataFrame) -> DataFrame:
    """Billed volume per provider and procedure at its mean rate before and after a change.

    No billed pair is dropped: ``status`` says whether its rate was KEPT, LOST
    or GAINED, or whether it is UNPRICED on both sides.  A cost without a rate
    is NULL, and so is the impact.
    """
    volume = billing.groupBy(*PAIR).agg(
        F.sum("paid_qty").cast(AMOUNT).alias("paid_qty"), F.sum("paid_amount").cast(AMOUNT).alias("paid_amount")
    )
    volume = billed = materialize(volume)
    for name, rates in (("old_rate", old_rates), ("new_rate", new_rates)):
        # Rates that nobody was billed for are left out where they arise.
        priced = provider_rates(keep_pairs(rates, billed, *PAIR)).select(*PAIR, F.col("provider_rate").alias(name))
        volume = join_null_safe(volume, priced, PAIR, "left")

    def cost(rate: str) -> Column:
        # Operands of 19 and 18 digits keep all eight decimals of the product.
        return F.col("paid_qty").cast("decimal(19,2)") * F.col(rate)

    old, new = F.col("old_rate").isNotNull(), F.col("new_rate").isNotNull()
    status = F.when(old & new, "KEPT").when(old, "LOST").when(new, "GAINED").otherwise("UNPRICED")
    impact = cost("new_rate").cast("decimal(37,8)") - cost("old_rate").cast("decimal(37,8)")
    return volume.select(
        *PAIR, "paid_qty", "paid_amount", "old_rate", "new_rate",
        cost("old_rate").cast(COST).alias("old_cost"),
        cost("new_rate").cast(COST).alias("new_cost"),
        impact.cast(COST).alias("impact"),
        status.alias("status"),
    )


def specialty_rate_gap(rates: DataFrame, specialties: DataFrame) -> DataFrame:
    """Each provider's mean rate beside the median of its specialty, per procedure.

    Spellings of a specialty that differ in case or outer blanks are one.  A
    provider is compared under each of its specialties.
    """
    group = ["specialty", "procedure_code"]
    named = specialties.select("provider_id", F.upper(F.trim("specialty")).alias("specialty")).distinct()
    compared = materialize(provider_rates(rates).drop("rate_rows").join(named, "provider_id"))
    median = materialize(join_null_safe(
        compared.groupBy(*group).agg(F.count(F.lit(1)).alias("providers")),
        median_within(compared, group, "provider_rate", "provider_id", "network_median", kind="decimal(20,7)"), group,
    ))
    return join_null_safe(compared, median, group).select(
        *group, "provider_id", "provider_rate", "network_median",
        (F.col("provider_rate") - F.col("network_median")).cast("decimal(20,7)").alias("gap"), "providers",
    )


def claim_price_check(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Each paid line against the lowest and highest rate its provider has for the procedure.

    The rates are reduced to one row per provider and procedure first, so they
    never multiply a line.  A line without a rate, amount or positive quantity
    is UNCHECKED.
    """
    bounds = rates.groupBy(*PAIR).agg(F.min("rate").alias("lowest_rate"), F.max("rate").alias("highest_rate"))
    beside = join_null_safe(
        lines.select("line_id", *PAIR, "paid_qty", "paid_amount"), bounds, PAIR, "left"
    )
    least, most = (F.round(F.col("paid_qty") * F.col(r), 2) for r in ("lowest_rate", "highest_rate"))
    checked = F.col("lowest_rate").isNotNull() & F.col("paid_amount").isNotNull() & (F.col("paid_qty") > 0)
    verdict = (
        F.when(~F.coalesce(checked, F.lit(False)), "UNCHECKED")
        .when(F.col("paid_amount") < least, "BELOW")
        .when(F.col("paid_amount") > most, "ABOVE")
        .otherwise("WITHIN")
    )
    overpaid = F.when(F.col("verdict") == "ABOVE", F.col("paid_amount") - most).when(
        F.col("verdict") != "UNCHECKED", F.lit(0)
    )
    return beside.withColumn("verdict", verdict).withColumn("overpaid", overpaid.cast(AMOUNT))


def _period(as_of: datetime, full_last_day: bool) -> Column:
    """Whether a line was served in the twelve closed months before ``as_of``."""
    first, last = window_bounds(as_of)
    served = F.col("service_at")
    if full_last_day:
        return (served >= ts(first)) & (served < ts(as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)))
    return served.between(ts(first), ts(last))


def paid_change_drivers(src: Sources, before: datetime, after: datetime, full_last_day: bool = True) -> DataFrame:
    """Split the change of each procedure's paid amount between two periods into its causes.

    Volume is the change in quantity at the old average price; price is what
    providers active in both periods charge more for their new quantity; the
    rest is a shift between providers.  Where a period has no quantity, the
    whole change is volume.  Both periods hold the payees in good standing at
    ``after``, and the claim lines are read once for both.
    """
    old, new = _period(before, full_last_day), _period(after, full_last_day)
    read = src.once("claim_lines", old | new, together="claim_id")
    lines = paid_lines(src, after, windowed=False, extra=("service_at",), lines=read)
    sums = [
        F.coalesce(F.sum(F.when(period, F.col(column))), F.lit(0)).cast("decimal(18,2)").alias(name)
        for name, period, column in (
            ("old_qty", old, "paid_qty"), ("new_qty", new, "paid_qty"),
            ("old_paid", old, "paid_amount"), ("new_paid", new, "paid_amount"),
        )
    ]
    own = lines.groupBy("procedure_code", "provider_id").agg(*sums)
    both = (F.col("old_qty") > 0) & (F.col("new_qty") > 0)
    # One exact quotient, rounded once: new_paid - new_qty * old_paid / old_qty.
    dearer = (F.col("new_paid") * F.col("old_qty") - F.col("new_qty") * F.col("old_paid")).cast("decimal(38,4)")
    own = own.withColumn("price", F.when(both, (dearer / F.col("old_qty")).cast(EFFECT)))
    names = ("old_qty", "new_qty", "old_paid", "new_paid")
    total = own.groupBy("procedure_code").agg(
        *(F.sum(n).cast("decimal(18,2)").alias(n) for n in names),
        F.coalesce(F.sum("price"), F.lit(0)).cast(EFFECT).alias("price"),
    )
    change = (F.col("new_paid") - F.col("old_paid")).cast(AMOUNT)
    more = ((F.col("new_qty") - F.col("old_qty")) * F.col("old_paid")).cast("decimal(38,4)")
    split = total.select(
        "procedure_code", *(F.col(n).cast(AMOUNT).alias(n) for n in names), change.alias("change"),
        F.when(both, more / F.col("old_qty")).otherwise(change).cast(EFFECT).alias("volume_effect"),
        F.when(both, F.col("price")).otherwise(F.lit(0)).cast(EFFECT).alias("price_effect"),
    )
    rest = F.col("change") - F.col("volume_effect") - F.col("price_effect")
    return split.withColumn("mix_effect", rest.cast(EFFECT))


def _changed_rates(
    src: Sources, pairs: DataFrame, tables: list[int], as_of: datetime, factor: Decimal
) -> DataFrame:
    """Provider rates of the given pairs that change when one unit table at a time is multiplied by ``factor``:
    columns table_id, provider_id, procedure_code, old_rate, new_rate.

    Each table is a scenario beside the present, told apart by bits (see
    ``ratebook.operators.instants``), so contracts are read and priced once.
    Only rates that differ from the present are copied per scenario.
    """
    every = (1 << len(tables) + 1) - 1
    own = src.spark.createDataFrame([(t, 1 << k) for k, t in enumerate(tables, 1)], "table_id long, own long")
    present = F.struct(F.col("unit_value").cast("decimal(17,8)"), (F.lit(every) - F.col("own")).alias(HELD))
    raised = F.struct((F.col("unit_value") * F.lit(factor)).cast("decimal(17,8)"), F.col("own").alias(HELD))
    versions = src.unit_values.join(own, "table_id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    versions = versions.withColumn("v", F.explode(F.array(present, raised))).select(
        "version_id", "table_id", "valid_to", F.col("v.col1").alias("unit_value"), F.col(f"v.{HELD}").alias(HELD)
    ).filter(F.col(HELD) != 0)
    candidates = dealt_candidates(src.with_table("unit_values", versions), (as_of,) * (len(tables) + 1), pairs)
    rates = resolve(candidates, src.occupation_map)

    # Place 0 counts the present rates; place k what table k adds to them and takes from them.
    now = F.getbit(HELD, F.lit(0))
    places = F.sequence(F.lit(0), F.lit(len(tables)))
    counts = F.filter(places, lambda k: F.when(k == 0, now == 1).otherwise(F.getbit(HELD, k) != now))
    sign = F.when(F.getbit(HELD, F.col("place")) == 1, 1).otherwise(-1)
    sums = rates.select(*keys_of(rates, *PAIR), "rate", HELD, F.explode(counts).alias("place"))
    sums = sums.groupBy(*keys_of(sums, *PAIR, "place")).agg(
        F.sum(F.col("rate") * sign).cast(SUM_TYPE).alias("total"), F.sum(sign).alias("rows")
    )
    pair = Window.partitionBy(*keys_of(sums, *PAIR))
    base = {f"old_{c}": F.coalesce(F.max(F.when(F.col("place") == 0, F.col(c))).over(pair), F.lit(0)) for c in ("total", "rows")}
    both = sums.withColumns(base).filter("place > 0 and old_rows > 0 and old_rows + rows > 0")
    old = exact_mean(F.col("old_total"), F.col("old_rows")).cast("decimal(18,6)")
    new = exact_mean((F.col("old_total") + F.col("total")).cast(SUM_TYPE), F.col("old_rows") + F.col("rows"))
    table = F.get(F.array(F.lit(None), *map(F.lit, tables)), F.col("place")).cast("long").alias("table_id")
    return both.select(table, *PAIR, old.alias("old_rate"), new.cast("decimal(18,6)").alias("new_rate")).filter(
        "old_rate <> new_rate"
    )


def unit_value_impact(src: Sources, billing: DataFrame, as_of: datetime, pct: float = 5) -> DataFrame:
    """What raising each unit-value table by ``pct`` percent, alone, adds to the cost of the billed volume.

    Unit tables are a catalogue of fixed size; their ids are read first, and
    up to 62 tables are worked out in one pass over the contracts.
    """
    tables = src.unit_values.select("table_id").distinct()
    ids = sorted(r.table_id for r in tables.collect())
    factor = 1 + Decimal(str(pct)) / 100
    volume = billing.groupBy(*PAIR).agg(F.coalesce(F.sum("paid_qty"), F.lit(0)).cast(AMOUNT).alias("paid_qty"))
    volume = materialize(volume)
    dearer = (F.col("new_rate") - F.col("old_rate")).cast("decimal(18,6)")
    # Operands of 19 and 18 digits keep all eight decimals of the product.
    cost = F.col("paid_qty").cast("decimal(19,2)") * dearer
    effects = tables.join(src.unit_tables.select("table_id", "unit_kind"), "table_id", "left")
    passes = [
        _changed_rates(src, volume, block, as_of, factor).join(volume, PAIR).groupBy("table_id").agg(
            F.countDistinct("provider_id").alias("providers"),
            F.sum("paid_qty").alias("affected_qty"), F.sum(cost).alias("impact"),
        )
        for block in _blocks(ids, MASK_BITS - 1)
    ]
    effects = effects.join(reduce(DataFrame.unionByName, passes), "table_id", "left")
    types = {"providers": "long", "affected_qty": AMOUNT, "impact": COST}
    return effects.select(
        "table_id", "unit_kind", *(F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in types.items())
    )


def _blocks(ids: list[int], size: int) -> list[list[int]]:
    """The ids in blocks; one empty block if there are none."""
    return [ids[k:k + size] for k in range(0, max(len(ids), 1), size)]
