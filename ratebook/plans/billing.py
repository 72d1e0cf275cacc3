"""Paid claims: enrichment, the billing window and the billing summary.

Claim lines are the largest input.  Every line-level predicate (payment,
grade, service window) is applied at the scan, claim-level predicates and
the payee's eligibility are applied to the claim headers before they meet
the lines, and lines are reduced to months by a partial aggregation before
the only shuffle of their grain.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.config import (
    BILLING_CATEGORIES,
    BILLING_MONTHS,
    LATE_DAYS,
    EXCLUDED_GRADES,
    EXCLUDED_PROVIDER_TYPE,
    PAID_STATUS,
)
from ratebook.functions.claims import after_month_close, age_band, calendar_age, in_months, in_window, window_bounds
from ratebook.functions.text import excluding
from ratebook.functions.validity import ts
from ratebook.operators.eligibility import eligible_providers, without_holds
from ratebook.operators.instants import keep_known, one_row_each, pick
from ratebook.operators.occupation import normalize_occupation
from ratebook.sources.schemas import BILLING_COLUMNS
from ratebook.sources.tables import Sources

ENRICHED_COLUMNS = (
    "line_id", "claim_id", "batch_id", "is_resubmission", "status", "regime_code",
    "regime_label", "provider_id", "category", "provider_type", "procedure_code",
    "grade_type", "occupation", "service_at", "birth_date", "paid_qty", "paid_amount",
)


def _claim_headers(src: Sources, where: Column | None = None) -> DataFrame:
    return src.once("claims", where).select(
        "claim_id", "batch_id",
        F.col("original_batch_id").isNotNull().alias("is_resubmission"),
        "status", "regime_code", "regime_label", "beneficiary_id",
        F.col("payee_provider_id").alias("provider_id"), "received_at",
    )


def _lines(src: Sources, where: Column | None = None) -> DataFrame:
    """One copy of each line, dealt out by claim for the join with the headers."""
    return src.once("claim_lines", where, together="claim_id")


def enrich_claim_lines(src: Sources) -> DataFrame:
    """Every delivered line (one copy of repeats) with its claim, batch,
    procedure, patient and payee attributes.  Claim, procedure and patient
    must exist; the payee is optional.
    """
    claims = _claim_headers(src).join(
        src.beneficiaries.select("beneficiary_id", "birth_date"), "beneficiary_id", "inner"
    )
    payees = src.providers.select("provider_id", "category", "provider_type")
    claims = claims.join(payees, "provider_id", "left")
    lines = _lines(src).join(
        src.procedures.select("procedure_id", "procedure_code"), "procedure_id", "inner"
    )
    return lines.join(claims, "claim_id", "inner").select(*ENRICHED_COLUMNS)


def line_is_paid():
    return (F.col("paid_qty") > 0) | (F.col("paid_amount") > 0)


def grade_billed():
    return excluding("grade_type", EXCLUDED_GRADES)


def billable_payees(src: Sources, as_of) -> DataFrame:
    """Ids of the providers whose claims billing counts at ``as_of``."""
    return pick(eligible_providers(src.providers, src.provider_holds, "billing", as_of), "provider_id")


def billed_claims(src: Sources, as_of) -> DataFrame:
    """Paid, original claims with a known regime and patient; of eligible payees, if ``as_of`` is given."""
    claims = _claim_headers(
        src,
        (F.col("status") == PAID_STATUS)
        & F.col("original_batch_id").isNull()
        & F.col("regime_code").isNotNull(),
    )
    if as_of is not None:
        claims = claims.join(billable_payees(src, as_of), "provider_id", "left_semi")
    claims = claims.join(
        src.beneficiaries.select("beneficiary_id", "birth_date"), "beneficiary_id", "inner"
    )
    return claims.select(
        "claim_id", "provider_id", "regime_label", "birth_date", "beneficiary_id", "received_at"
    )


def paid_lines(
    src: Sources, as_of, windowed: bool = True, extra: tuple[str, ...] = (),
    lines: DataFrame | None = None, where: Column | None = None,
) -> DataFrame:
    """The paid, eligible lines that billing sums, with age and age band.

    ``windowed=False`` keeps every service month (running totals); without
    ``as_of`` the lines of all payees are kept;
    ``extra`` adds ``beneficiary_id``, ``service_at`` or ``received_at``;
    ``lines`` substitutes another source of claim lines, such as a stream;
    ``where`` narrows them down at the scan.
    """
    cond = line_is_paid() & grade_billed()
    if windowed:
        cond = cond & in_window("service_at", as_of)
    if where is not None:
        cond = cond & where
    kept = (_lines(src, cond) if lines is None else lines.filter(cond)).join(
        src.procedures.select("procedure_id", "procedure_code"), "procedure_id", "inner"
    )
    joined = kept.join(billed_claims(src, as_of), "claim_id", "inner")
    age = calendar_age("birth_date", "service_at")
    cols = [
        "line_id", "provider_id", "procedure_code", "occupation",
        age.alias("age"), age_band(age).alias("age_band"),
        F.year("service_at").alias("year"), F.month("service_at").alias("month"),
        F.upper(F.col("regime_label")).alias("regime"),
        "paid_qty", "paid_amount", *extra,
    ]
    return joined.select(*cols)


def paid_claim_lines(src: Sources, as_of) -> DataFrame:
    return paid_lines(src, as_of)


BILLING_KEYS = ("provider_id", "procedure_code", "occupation", "age", "year", "month", "regime")


def sum_billing(lines: DataFrame) -> DataFrame:
    """Sum paid quantity and amount by provider, procedure, occupation, age in
    years, month and regime.  The age itself is not output, only its band, so
    visible keys can repeat; never deduplicate this output.
    """
    return (
        lines.groupBy(*BILLING_KEYS)
        .agg(
            F.sum("paid_qty").cast("decimal(18,2)").alias("paid_qty"),
            F.sum("paid_amount").cast("decimal(18,2)").alias("paid_amount"),
        )
        .withColumn("age_band", age_band("age"))
        .select(*BILLING_COLUMNS)
    )


def billing_summary(src: Sources, as_of) -> DataFrame:
    return sum_billing(paid_lines(src, as_of))


def billing_sums(src: Sources, dates: tuple[datetime, ...]) -> DataFrame:
    """Sums of all months that the billing summaries of several dates cover, each with the dates
    at which its payee was in good standing; see ``as_stood``.

    Claims are read, joined and summed once for the whole span.  What was paid for up to a
    month's closing time is also summed apart, since the snapshot whose window ends with
    that month has nothing later.
    """
    spans = [window_bounds(t) for t in dates]
    span = F.col("service_at").between(ts(min(s for s, _ in spans)), ts(max(e for _, e in spans)))
    lines = paid_lines(src, None, windowed=False, extra=("service_at",), where=span)
    closed = ~after_month_close("service_at")
    sums = lines.groupBy(*BILLING_KEYS).agg(
        F.sum("paid_qty").alias("paid_qty"), F.sum("paid_amount").alias("paid_amount"),
        F.sum(F.when(closed, F.col("paid_qty"))).alias("closed_qty"),
        F.sum(F.when(closed, F.col("paid_amount"))).alias("closed_amount"),
        F.max(closed).alias("has_closed"),
    )
    return keep_known(sums, billable_payees(src, dates), "provider_id")


def as_stood(sums: DataFrame) -> DataFrame:
    """The billing summary at the date in ``snapshot``, from ``billing_sums`` of payees in good standing then."""
    age = (F.year("snapshot") - F.col("year")) * 12 + F.month("snapshot") - F.col("month")
    newest = age == 1
    seen = sums.filter(age.between(1, BILLING_MONTHS) & (~newest | F.col("has_closed")))
    return seen.withColumns({
        "paid_qty": F.when(newest, F.col("closed_qty")).otherwise(F.col("paid_qty")).cast("decimal(18,2)"),
        "paid_amount": F.when(newest, F.col("closed_amount")).otherwise(F.col("paid_amount")).cast("decimal(18,2)"),
        "age_band": age_band("age"),
    }).select("snapshot", *BILLING_COLUMNS)


def billing_snapshots(src: Sources, dates: tuple[datetime, ...]) -> DataFrame:
    """The billing summaries as they stood at several dates, told apart by ``snapshot``."""
    return as_stood(one_row_each(billing_sums(src, dates), dates, "snapshot"))


def billing_with_norm(src: Sources, as_of) -> DataFrame:
    """The billing fact as loaded: the summary plus the normalised occupation."""
    return with_norm(src, billing_summary(src, as_of))


def billing_of_months(src: Sources, as_of: datetime, months: Sequence[int]) -> DataFrame:
    """The part of the billing fact that the given months (yyyymm) make up, for all payees.

    Whether a payee is in good standing depends on the date of a report and not
    on its claims, so it is left to the reader.
    """
    where = in_window("service_at", as_of) & in_months("service_at", months)
    return with_norm(src, sum_billing(paid_lines(src, None, windowed=False, where=where)))


def with_norm(src: Sources, billing: DataFrame) -> DataFrame:
    out = normalize_occupation(billing, src.occupation_map)
    return out.select(
        "provider_id", "procedure_code", "occupation", "occupation_norm", "age_band",
        "year", "month", "regime", "paid_qty", "paid_amount",
    )


def billed_providers(billing: DataFrame) -> DataFrame:
    """Distinct providers with at least one billing row (partial aggregation)."""
    return billing.select("provider_id").filter(F.col("provider_id").isNotNull()).distinct()


# Reason codes of the claim-quality audit, in the order they are tested.
AUDIT_REASONS = (
    "ORPHAN_CLAIM", "ORPHAN_PROCEDURE", "ORPHAN_BENEFICIARY", "NOT_PAID", "RESUBMISSION",
    "NO_REGIME", "ZERO_PAYMENT", "OUT_OF_WINDOW", "PROVIDER_TYPE", "CATEGORY",
    "GRADE_EXCLUDED", "PROVIDER_HELD", "BILLED",
)


def claim_quality_audit(src: Sources, as_of: datetime) -> DataFrame:
    """Count raw lines by the first reason they miss billing.

    Every lookup is a left join so that no line is lost; the reason is one
    ``CASE`` over the joined flags and the counts are a partial aggregate.
    """
    claims = _claim_headers(src)
    bens = src.beneficiaries.select(
        F.col("beneficiary_id").alias("__ben"), F.lit(True).alias("__has_ben")
    )
    claims = claims.join(bens, claims["beneficiary_id"] == bens["__ben"], "left").drop("__ben")
    providers = src.providers.select("provider_id", "category", "provider_type")
    claims = claims.join(providers, "provider_id", "left")
    held = without_holds(
        src.providers.select("provider_id"), src.provider_holds, as_of, True, True
    ).select(F.col("provider_id").alias("__free"))
    claims = claims.join(held, claims["provider_id"] == held["__free"], "left")
    claims = claims.withColumn("__known_claim", F.lit(True))
    procs = src.procedures.select(F.col("procedure_id").alias("__pid"), F.lit(True).alias("__has_proc"))
    lines = _lines(src).join(procs, F.col("procedure_id") == F.col("__pid"), "left")
    lines = lines.select("line_id", "claim_id", "grade_type", "service_at", "paid_qty",
                         "paid_amount", "__has_proc")
    joined = lines.join(claims.drop("received_at"), "claim_id", "left")
    typed = F.col("provider_type").isNotNull() & (
        F.col("provider_type") != EXCLUDED_PROVIDER_TYPE
    )
    reason = (
        F.when(F.col("__known_claim").isNull(), "ORPHAN_CLAIM")
        .when(F.col("__has_proc").isNull(), "ORPHAN_PROCEDURE")
        .when(F.col("__has_ben").isNull(), "ORPHAN_BENEFICIARY")
        .when(F.col("status") != PAID_STATUS, "NOT_PAID")
        .when(F.col("is_resubmission"), "RESUBMISSION")
        .when(F.col("regime_code").isNull(), "NO_REGIME")
        .when(~F.coalesce(line_is_paid(), F.lit(False)), "ZERO_PAYMENT")
        .when(~F.coalesce(in_window("service_at", as_of), F.lit(False)), "OUT_OF_WINDOW")
        .when(~F.coalesce(typed, F.lit(False)), "PROVIDER_TYPE")
        .when(~F.coalesce(F.col("category").isin(list(BILLING_CATEGORIES)), F.lit(False)), "CATEGORY")
        .when(~F.coalesce(grade_billed(), F.lit(False)), "GRADE_EXCLUDED")
        .when(F.col("__free").isNull(), "PROVIDER_HELD")
        .otherwise("BILLED")
    )
    return (
        joined.withColumn("reason", reason)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("paid_amount").alias("paid_amount"))
        .select("reason", "lines", F.col("paid_amount").cast("decimal(28,2)").alias("paid_amount"))
    )


def late_claims_by_month(src: Sources, as_of, late_days: int = LATE_DAYS) -> DataFrame:
    """Paid activity per service month and how much of it arrived late
    (received more than ``late_days`` days after service)."""
    lines = paid_lines(src, as_of, extra=("service_at", "received_at"))
    late = F.col("received_at") > (F.col("service_at") + F.expr(f"INTERVAL {int(late_days)} DAYS"))
    return lines.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(late.cast("long")), F.lit(0)).cast("long").alias("late_lines"),
        F.sum("paid_amount").cast("decimal(28,2)").alias("paid_amount"),
        F.coalesce(F.sum(F.when(late, F.col("paid_amount"))), F.lit(0).cast("decimal(28,2)"))
        .cast("decimal(28,2)").alias("late_paid"),
    )


def approx_patients_per_provider(src: Sources, as_of, rsd: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog++ estimate of distinct patients per
    provider; the sketch merges map-side, so no provider's patients are
    gathered in one place."""
    lines = paid_lines(src, as_of, extra=("beneficiary_id",))
    return lines.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("beneficiary_id", rsd).alias("approx_patients"),
    )
