"""Dealing priced rows out by provider, and those of very large providers by procedure code too.

Rates are compared within a provider, so rows that lie together by provider need no
further shuffle.  A hospital network may hold a fixed part of all contracts, though,
which no single task should price.  Its rows are dealt out by ``SHARE`` as well, a
column that depends on provider and procedure code alone.  Groups that have both among
their keys are the same with or without it, and stay where they are if it is named.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Not there if no provider is that large; an empty string for all other providers.
SHARE = "provider_share"


def keys_of(df: DataFrame, *keys: str) -> list[str]:
    """The keys, and the share if rows have one and the keys determine it."""
    shared = SHARE in df.columns and {"provider_id", "procedure_code"} <= set(keys)
    return [*keys, SHARE] if shared else list(keys)


def share_of(crowded: Sequence[int], code_bin: Column) -> Column:
    """The share of a row, given the bin of its procedure code."""
    return F.when(F.col("provider_id").isin(list(crowded)), F.coalesce(code_bin, F.lit(""))).otherwise("")


def deal_out(df: DataFrame, partitions: int) -> DataFrame:
    """Rows of a provider, or of a share of it, in one partition."""
    return df.repartition(partitions, "provider_id", *([SHARE] if SHARE in df.columns else []))
