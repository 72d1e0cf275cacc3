"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

from ratebook.sources.schemas import RAW_TABLES


def register_tables(con, location: str, names=RAW_TABLES) -> None:
    for name in names:
        con.execute(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')"
        )


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (datetime, date)):
        return ("t", v.isoformat())
    if v is None:
        return ("n", None)
    return ("s", str(v))


def _key(row):
    return tuple(("f", round(v[1], 4)) if v[0] == "f" else (v[0], repr(v[1])) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "d" and b[0] in ("d", "i"):
        return a[1] == Decimal(b[1]) if b[0] == "i" else a[1] == b[1]
    if a[0] == "i" and b[0] == "d":
        return Decimal(a[1]) == b[1]
    return a == b


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs oracle {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i} differs: spark {a} vs oracle {b}"
    return True, ""


def compare(df, con, sql: str) -> tuple[bool, str]:
    spark_rows = [tuple(r) for r in df.collect()]
    duck_rows = con.execute(sql).fetchall()
    return same_rows(spark_rows, duck_rows)
