"""Reference SQL of the jobs, for DuckDB over the raw tables registered as views.

Each ``<name>.sql`` states what one job returns at the default evaluation
instant, independently of the Spark plans; ``statement(name)`` inlines the
statements it builds on as common table expressions so that the result runs
over the raw tables alone.  The tests compare each job with its statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

HERE = Path(__file__).parent


@cache
def _raw(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def _deps(name: str) -> list[str]:
    body = _raw(name)
    return [
        other for other in names()
        if other != name and re.search(rf"\b(FROM|JOIN)\s+{other}\b", body)
    ]


def statement(name: str) -> str:
    """The statement of ``name`` with every statement it reads inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(n):
            visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_strip(_raw(n))}\n)" for n in order[:-1]]
    body = _strip(_raw(name))
    if not ctes:
        return body
    if body.lstrip().upper().startswith("WITH "):
        body = body.lstrip()[5:]
        return "WITH " + ",\n".join(ctes) + ",\n" + body
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _strip(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")
