"""One plan for several instants.

Most rows of a plan hold at many instants alike: a contract that is valid all
year is the same row in twelve monthly snapshots.  Where a job is given a tuple
of instants instead of one, its rows carry a bit mask of the instants at which
they hold.  Filters clear bits, joins keep the bits that both sides have, and
equal rows put their bits together.  Nothing is read, joined or fanned out again
for a further instant.

With a single instant these functions are plain filters, joins and ``distinct``.

An instant may occur more than once in the tuple.  Each place then stands for a
scenario, told apart by source rows that carry a mask themselves: unit values
that hold in one scenario only, for example.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.dealing import SHARE, keys_of

Instants = datetime | str | tuple[datetime, ...]

HELD = "held_at"
# Instants that one mask can tell apart.
MASK_BITS = 63


def held_when(test: Callable[..., Column], instants: tuple[datetime, ...]) -> Column:
    """Mask of the instants for which the test holds."""
    places: dict[datetime, int] = {}
    for k, t in enumerate(instants):
        places[t] = places.get(t, 0) | 1 << k
    bits = [F.when(test(t), F.lit(mask)).otherwise(F.lit(0)).cast("long") for t, mask in places.items()]
    return reduce(Column.bitwiseOR, bits)


def pick(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns, and the mask and the provider's share if rows have them."""
    return df.select(*columns, *[c for c in (HELD, SHARE) if c in df.columns])


def keep_at(df: DataFrame, test: Callable[..., Column], as_of: Instants) -> DataFrame:
    """The rows for which ``test(as_of)`` holds."""
    if not isinstance(as_of, tuple):
        return df.filter(test(as_of))
    mask = held_when(test, as_of)
    return df.withColumn(HELD, F.col(HELD).bitwiseAND(mask) if HELD in df.columns else mask).filter(F.col(HELD) != 0)


def keep_known(df: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in ``known`` at the same instant."""
    if HELD not in known.columns:
        return df.join(known, key, "left_semi")
    once = distinct_rows(known, key).withColumnRenamed(HELD, "__known_at")
    joined = df.join(once, key)
    both = F.col("__known_at")
    if HELD in df.columns:
        both = both.bitwiseAND(F.col(HELD))
    return joined.withColumn(HELD, both).drop("__known_at").filter(F.col(HELD) != 0)


def drop_known(df: DataFrame, others: DataFrame, test: Callable[..., Column], key: str, as_of: Instants) -> DataFrame:
    """The rows whose key no row of ``others`` has for which ``test(as_of)`` holds."""
    found = keep_at(others, test, as_of)
    if not isinstance(as_of, tuple):
        found = found.select(F.col(key).alias("__held"))
        return df.join(found, df[key] == found["__held"], "left_anti")
    found = distinct_rows(found, key).withColumnRenamed(HELD, "__gone_at")
    left = F.bitwise_not(F.coalesce("__gone_at", F.lit(0)))
    if HELD in df.columns:
        left = left.bitwiseAND(F.col(HELD))
    else:
        left = left.bitwiseAND(F.lit((1 << len(as_of)) - 1))
    return df.join(found, key, "left").withColumn(HELD, left).drop("__gone_at").filter(F.col(HELD) != 0)


def distinct_rows(df: DataFrame, *columns: str) -> DataFrame:
    """The distinct values of the columns at each instant."""
    columns = keys_of(df, *columns)
    if HELD not in df.columns:
        return df.select(*columns).distinct()
    return df.groupBy(*columns).agg(F.bit_or(HELD).alias(HELD))


def keep_lowest(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """All rows with the lowest ``order`` of their key at each instant; for masked rows only."""
    lower = Window.partitionBy(*key).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.bit_or(HELD).over(lower), F.lit(0))
    return df.withColumn("__taken", taken).withColumn(
        HELD, F.col(HELD).bitwiseAND(F.bitwise_not("__taken"))
    ).drop("__taken").filter(F.col(HELD) != 0)


def one_row_each(df: DataFrame, instants: tuple[datetime, ...], name: str) -> DataFrame:
    """A copy of each row for every instant at which it holds, with the date in a new column."""
    dates = F.array(*[F.lit(t.date()) for t in instants])
    held = F.filter(dates, lambda _, k: F.getbit(F.col(HELD), k) == 1)
    return df.withColumn(name, F.explode(held)).drop(HELD)
