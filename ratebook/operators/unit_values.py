"""Lookup of the current fee, cost and film unit values of a contract.

Validity is tested after the left join on purpose: a unit table without any
version keeps the contract with a NULL value, while a table whose versions
have all expired removes it.  Filtering the versions before the join would
keep such contracts with a NULL value instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.functions.validity import not_expired, open_ended
from ratebook.operators.instants import HELD, Instants, keep_at

KINDS = ("fee", "cost", "film")


def _valid(end: str, validity: str, as_of):
    if validity == "not_expired":
        return not_expired(end, as_of)
    if validity == "open":
        return open_ended(end)
    raise ValueError(validity)


def attach_unit_values(
    df: DataFrame,
    unit_values: DataFrame,
    as_of: Instants,
    validity: str = "not_expired",
    kinds: Sequence[str] = KINDS,
    unit_tables: DataFrame | None = None,
) -> DataFrame:
    """Add ``<kind>_value`` and the ``<kind>_version_id`` it comes from for each
    kind, one row per surviving version combination.

    ``df`` carries ``<kind>_table_id``.  With ``unit_tables`` given the lookup is
    strict: the table must exist and have a current version, otherwise the
    row is dropped.  Without it a table with no version gives a NULL value and
    a table with only outdated versions drops the row.  The versions are a
    small catalogue, so Spark broadcasts them and the three lookups run inside
    one pipelined stage.  Versions that carry a mask of instants give their
    value at these only (see ``ratebook.operators.instants``).
    """
    # One projection of the catalogue for every kind, so the three lookups
    # (and every tier of a query) share one broadcast.
    masked = [F.col(HELD).alias("__version_at")] if HELD in unit_values.columns else []
    versions = unit_values.select("version_id", "table_id", "unit_value", "valid_to", *masked)
    current_tables = None
    if unit_tables is not None:
        current_tables = unit_tables.select("table_id")
    for kind in kinds:
        tid = f"{kind}_table_id"
        v = versions.alias(f"__{kind}")
        vid, vt, vv, vend, *held = (F.col(f"__{kind}.{c}") for c in versions.columns)
        if current_tables is None:
            df = df.join(v, df[tid] == vt, "left")
        else:
            df = df.join(current_tables, df[tid] == current_tables["table_id"], "left_semi")
            df = df.join(v, df[tid] == vt, "inner")
        df = keep_at(df, lambda t, end=vend: _valid(end, validity, t), as_of)
        for mask in held:
            both = F.col(HELD).bitwiseAND(F.coalesce(mask, F.col(HELD)))
            df = df.withColumn(HELD, both).filter(F.col(HELD) != 0)
        df = df.withColumns({f"{kind}_value": vv, f"{kind}_version_id": vid}).drop(vid, vt, vv, vend, *held)
    return df
