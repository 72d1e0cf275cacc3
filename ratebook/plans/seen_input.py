"""What a billing load has seen of its input, and which months later input touches.

Lines are remembered as one digest per service month, which a scan without any
shuffle gives.  Claim headers, which say nothing about months, are remembered
one by one as id and digest; the few that changed are looked up in the lines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.claims import in_months, in_window
from ratebook.plans.billing import billed_claims, grade_billed, line_is_paid
from ratebook.sources.tables import Sources

LINE_FIELDS = ("line_id", "claim_id", "procedure_id", "occupation", "service_at", "paid_qty", "paid_amount")
CLAIM_FIELDS = ("provider_id", "regime_label", "birth_date")


def _row_digest(*columns: str) -> Column:
    """Hash of a row in which a null differs from a value that is absent."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def _digest(*columns: str) -> Column:
    """Digest of a set of rows, whatever their order."""
    total = F.sum(_row_digest(*columns).cast("decimal(38,0)"))
    return F.concat_ws("/", F.count(F.lit(1)).cast("string"), total.cast("string"))


def _service_month() -> Column:
    return F.year("service_at") * 100 + F.month("service_at")


def _window_lines(src: Sources, as_of: datetime) -> DataFrame:
    return src.claim_lines.filter(line_is_paid() & grade_billed() & in_window("service_at", as_of))


def months_seen(src: Sources, as_of: datetime) -> dict[int, str]:
    """Digest of the lines of each month of the window (yyyymm).

    The catalogues that every line is looked up in are part of each digest.  A
    line delivered again changes its month's digest, though not its billing.
    """
    lookups = "|".join(
        str(table.agg(_digest(*columns)).first()[0])
        for table, columns in (
            (src.procedures, ("procedure_id", "procedure_code")),
            (src.occupation_map, ("occupation", "occupation_norm")),
        )
    )
    months = _window_lines(src, as_of).groupBy(_service_month().alias("m")).agg(_digest(*LINE_FIELDS).alias("digest"))
    return {r["m"]: f"{r['digest']}|{lookups}" for r in months.collect()}


def claims_seen(src: Sources) -> DataFrame:
    """Every claim that can be billed, with a digest of what billing takes from it."""
    return billed_claims(src, None).select("claim_id", _row_digest(*CLAIM_FIELDS).alias("digest"))


def changed_claims(now: DataFrame, before: DataFrame) -> DataFrame:
    """Ids of the claims that are new, gone or different."""
    old = before.withColumnRenamed("digest", "__before")
    joined = now.join(old, "claim_id", "full_outer")
    return joined.filter(~F.col("digest").eqNullSafe(F.col("__before"))).select("claim_id")


def months_of_claims(src: Sources, as_of: datetime, claims: DataFrame, among: list[int]) -> set[int]:
    """Those of the given months in which the claims have lines."""
    if not among:
        return set()
    lines = _window_lines(src, as_of).filter(in_months("service_at", among))
    found = lines.join(claims, "claim_id", "left_semi").select(_service_month().alias("m")).distinct()
    return {r["m"] for r in found.collect()}
