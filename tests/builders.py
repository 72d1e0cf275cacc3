"""Small hand-built extracts for unit tests.

Every value here is made up for the tests; tables not given are empty.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from ratebook.sources.schemas import SCHEMAS
from ratebook.sources.tables import Sources

AS_OF = datetime(2024, 3, 15, 12, 0, 0)
PAST = datetime(2020, 1, 1)
FUTURE = datetime(2030, 1, 1)


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def frame(spark: SparkSession, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    fields = schema.fieldNames()
    data = [tuple(r.get(f) for f in fields) for r in rows]
    return spark.createDataFrame(data, schema)


def sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Sources(spark, "unused", frames)


def provider(pid: int, **kw) -> dict:
    row = dict(
        provider_id=pid, tax_id=f"{pid:011d}", provider_name=f"Provider {pid}", state="SP",
        city="Campinas", legal_type="PJ", category=1, category_name="CLINICA", provider_type=1,
        accredited_at=PAST, deaccredited_at=None, blocked_at=None,
    )
    row.update(kw)
    return row


def procedure(pid: int, code: str, inactive: str = "N") -> dict:
    return dict(procedure_id=pid, procedure_code=code, description=f"Procedure {code}", inactive=inactive)


def unit(version: int, table: int, kind: str, value, valid_to=None) -> dict:
    return dict(version_id=version, table_id=table, unit_kind=kind, unit_value=D(value),
                valid_from=PAST, valid_to=valid_to)


def header(table: int, kind: str) -> dict:
    return dict(table_id=table, unit_kind=kind, description=f"{kind} table {table}")


# Base pricing case: quantities 10 / 4 / 2, unit values 2.5 / 1.5 / 20 and
# percentages 80 / 50 / 100 for fee / cost / film.
BASE_UNITS = [unit(1, 1, "FEE", 2.5), unit(2, 2, "COST", 1.5), unit(3, 3, "FILM", 20)]
BASE_HEADERS = [header(1, "FEE"), header(2, "COST"), header(3, "FILM")]
TABLE_IDS = dict(fee_table_id=1, cost_table_id=2, film_table_id=3)
PCTS = dict(fee_pct=D(80), cost_pct=D(50), film_pct=D(100))
QTYS = dict(fee_qty=D(10), cost_qty=D(4), film_qty=D(2))


def contract(cid: int, tier: int, **kw) -> dict:
    row = dict(contract_id=cid, tier=tier, provider_id=1, valid_from=PAST, valid_to=None)
    if tier in (1, 4):
        row.update(procedure_id=10, **QTYS, **PCTS, **TABLE_IDS)
    if tier == 1:
        row.update(regime_code=1)
    if tier in (2, 5):
        row.update(price_list_id=7, code_from="2.00.00.000", code_to="2.99.99.999", **PCTS, **TABLE_IDS)
    if tier == 2:
        row.update(regime_code=1)
    if tier == 3:
        row.update(procedure_id=11, package_items=[
            dict(generated_procedure_id=10, fee_qty=D(10), cost_qty=D(4), fee_table_id=1, cost_table_id=2)
        ])
    row.update(kw)
    return row


def list_item(item: int, procedure_id: int = 10, **kw) -> dict:
    row = dict(item_id=item, price_list_id=7, procedure_id=procedure_id, valid_to=None, **QTYS)
    row.update(kw)
    return row


def pricing_sources(spark, contracts, units=None, headers=None, providers=None, holds=None,
                    items=None, procedures=None, specialties=None):
    return sources(
        spark,
        rate_contracts=contracts,
        unit_values=BASE_UNITS if units is None else units,
        unit_tables=BASE_HEADERS if headers is None else headers,
        providers=[provider(1)] if providers is None else providers,
        provider_holds=holds or [],
        price_list_items=[list_item(100)] if items is None else items,
        procedures=procedures or [procedure(10, "2.01.01.001"), procedure(11, "2.01.01.002"),
                                  procedure(12, "1.01.01.012")],
        provider_specialties=specialties or [],
        occupation_map=[],
    )


def birth(y, m, d) -> date:
    return date(y, m, d)
