"""Provider eligibility policies.

Each pricing tier and the billing job check providers differently; the
policies are kept apart on purpose, as data, and never unified.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.config import (
    BILLING_CATEGORIES,
    EXCLUDED_PROVIDER_TYPE,
    LEAVE,
    PROCESS,
    RATE_CATEGORIES,
    TERMINATION,
)
from ratebook.functions.validity import in_progress, not_expired, still_running, ts
from ratebook.operators.instants import Instants, drop_known, keep_at

POLICIES = ("tier1", "tier3", "specialties", "tier5", "billing")


def open_leave(as_of) -> Column:
    """A leave hold whose end is open or on/after ``as_of``; its start is ignored."""
    return (F.col("hold_kind") == LEAVE) & still_running("valid_to", as_of)


def termination(as_of) -> Column:
    """A termination process already started and not yet finished."""
    return (
        (F.col("hold_kind") == PROCESS)
        & (F.col("process_type") == TERMINATION)
        & in_progress("valid_from", "valid_to", as_of)
    )


def provider_checks(policy: str, as_of) -> tuple[Column, bool, bool]:
    """(predicate on provider columns, needs no open leave, needs no termination)."""
    rate_cat = F.col("category").isin(list(RATE_CATEGORIES))
    accredited = F.col("accredited_at").isNotNull()
    not_deaccredited = not_expired("deaccredited_at", as_of)
    not_blocked = not_expired("blocked_at", as_of)
    if policy == "tier1":
        return accredited & rate_cat, False, False
    if policy == "tier3":
        return not_deaccredited & rate_cat, True, True
    if policy == "specialties":
        return accredited & rate_cat & not_deaccredited & not_blocked, True, False
    if policy == "tier5":
        accredited_by = F.col("accredited_at") <= ts(as_of)
        return accredited_by & not_deaccredited & not_blocked & rate_cat, True, False
    if policy == "billing":
        typed = F.col("provider_type").isNotNull() & (
            F.col("provider_type") != EXCLUDED_PROVIDER_TYPE
        )
        return typed & F.col("category").isin(list(BILLING_CATEGORIES)), True, True
    raise ValueError(f"unknown policy {policy!r}")


def without_holds(
    df: DataFrame, holds: DataFrame, as_of: Instants, leave: bool = True, term: bool = False,
    key: str = "provider_id",
) -> DataFrame:
    """Drop rows whose provider has an open leave and/or a running termination."""
    tests = [test for test, wanted in ((open_leave, leave), (termination, term)) if wanted]
    if not tests:
        return df
    return drop_known(df, holds, lambda t: reduce(Column.__or__, [test(t) for test in tests]), key, as_of)


def eligible_providers(providers: DataFrame, holds: DataFrame, policy: str, as_of: Instants) -> DataFrame:
    """Providers passing ``policy`` at ``as_of``, with all provider columns."""
    passing = keep_at(providers, lambda t: provider_checks(policy, t)[0], as_of)
    _, leave, term = provider_checks(policy, as_of[0] if isinstance(as_of, tuple) else as_of)
    return without_holds(passing, holds, as_of, leave, term)


def eligibility_flags(providers: DataFrame, holds: DataFrame, as_of) -> DataFrame:
    """One row per provider with one boolean per policy."""
    flags = holds.groupBy("provider_id").agg(
        F.max(open_leave(as_of).cast("int")).alias("__leave"),
        F.max(termination(as_of).cast("int")).alias("__term"),
    )
    joined = providers.join(flags, "provider_id", "left")
    no_leave = F.coalesce(F.col("__leave"), F.lit(0)) == 0
    no_term = F.coalesce(F.col("__term"), F.lit(0)) == 0
    cols = [F.col("provider_id")]
    for policy in POLICIES:
        pred, leave, term = provider_checks(policy, as_of)
        cond = F.coalesce(pred, F.lit(False))
        if leave:
            cond = cond & no_leave
        if term:
            cond = cond & no_term
        cols.append(cond.alias(policy))
    return joined.select(*cols)
