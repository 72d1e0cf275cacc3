"""Hand-worked pricing cases for the five tiers.

Base input (fee / cost / film): quantities 10 / 4 / 2, unit values 2.5 /
1.5 / 20, percentages 80 / 50 / 100.  ``[]`` means the tier yields no row.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from ratebook.plans import tiers
from tests.builders import (
    AS_OF, BASE_UNITS, FUTURE, PAST, D, contract, list_item, pricing_sources, provider, unit,
)

JOBS = {
    1: tiers.regime_item_rates,
    2: tiers.regime_range_rates,
    3: tiers.package_rates,
    4: tiers.item_rates,
    5: tiers.range_rates,
}


def _units(replace_fee=None, drop_kind=None, extra=None):
    units = [u for u in BASE_UNITS if u["unit_kind"] != drop_kind]
    if replace_fee is not None:
        units = [u for u in units if u["unit_kind"] != "FEE"] + replace_fee
    return units + (extra or [])


def _zero_qty(row):
    return {**row, "fee_qty": D(0), "cost_qty": D(0), "film_qty": D(0)}


CASES = {
    "base": (dict(), {1: [63], 2: [63], 3: [31], 4: [63], 5: [63]}),
    "film table without versions": (
        dict(units=_units(drop_kind="FILM")), {1: [23], 2: [], 3: [31], 4: [25], 5: [25]}),
    "fee table without versions": (
        dict(units=_units(drop_kind="FEE")), {1: [None], 2: [], 3: [None], 4: [51], 5: [51]}),
    "fee version with null value": (
        dict(units=_units(replace_fee=[unit(1, 1, "FEE", None)])),
        {1: [None], 2: [51], 3: [None], 4: [51], 5: [51]}),
    "fee table with only an expired version": (
        dict(units=_units(replace_fee=[unit(1, 1, "FEE", 2.5, valid_to=PAST)])),
        {1: [], 2: [], 3: [], 4: [], 5: []}),
    "fee version ending in the future": (
        dict(units=_units(replace_fee=[unit(1, 1, "FEE", 2.5, valid_to=FUTURE)])),
        {1: [63], 2: [63], 3: [], 4: [63], 5: []}),
    "second open fee version": (
        dict(units=_units(extra=[unit(9, 1, "FEE", 3)])),
        {1: [63, 67], 2: [63, 67], 3: [31, 36], 4: [63, 67], 5: [63, 67]}),
    "fee percentage null": (
        dict(contract=dict(fee_pct=None)), {1: [None], 2: [], 3: [31], 4: [68], 5: [None]}),
    "all quantities zero": (
        dict(zero=True), {1: [0], 2: [], 3: [0], 4: [0], 5: [0]}),
    "contract ends in the future": (
        dict(contract=dict(valid_to=FUTURE)), {1: [63], 2: [63], 3: [31], 4: [], 5: []}),
    "contract ends at as_of": (
        dict(contract=dict(valid_to=AS_OF)), {1: [], 2: [], 3: [], 4: [], 5: []}),
    "contract start null": (
        dict(contract=dict(valid_from=None)), {1: [], 2: [], 3: [], 4: [], 5: [63]}),
    "leave ends at as_of": (
        dict(holds=[dict(hold_id=1, provider_id=1, hold_kind="LEAVE", valid_from=PAST, valid_to=AS_OF)]),
        {1: [63], 2: [63], 3: [], 4: [63], 5: []}),
    "provider blocked in the past": (
        dict(providers=[provider(1, blocked_at=PAST)]), {1: [63], 2: [63], 3: [31], 4: [63], 5: []}),
    "provider in termination": (
        dict(holds=[dict(hold_id=1, provider_id=1, hold_kind="PROCESS", process_type="D",
                         valid_from=PAST, valid_to=None)]),
        {1: [63], 2: [63], 3: [], 4: [63], 5: [63]}),
}


def _rates(spark, tier, setup):
    row = contract(1, tier, **setup.get("contract", {}))
    items = [list_item(100)]
    if setup.get("zero"):
        if tier in (2, 5):
            items = [_zero_qty(items[0])]
        elif tier == 3:
            row["package_items"] = [{**row["package_items"][0], "fee_qty": D(0), "cost_qty": D(0)}]
        else:
            row = _zero_qty(row)
    src = pricing_sources(
        spark, [row], units=setup.get("units"), providers=setup.get("providers"),
        holds=setup.get("holds"), items=items,
    )
    rows = JOBS[tier](src, AS_OF).collect()
    return sorted((r["rate"] for r in rows), key=lambda v: (v is not None, v))


@pytest.mark.parametrize("case", list(CASES))
def test_tier_pricing(spark, case):
    setup, expected = CASES[case]
    for tier, want in expected.items():
        got = _rates(spark, tier, setup)
        want_dec = sorted((None if w is None else Decimal(w) for w in want),
                          key=lambda v: (v is not None, v))
        assert got == want_dec, f"{case}: tier {tier} gave {got}, expected {want}"


def test_package_rounds_half_up_to_cents(spark):
    row = contract(1, 3, package_items=[dict(generated_procedure_id=10, fee_qty=D("0.938"),
                                             cost_qty=D(0), fee_table_id=1, cost_table_id=2)])
    src = pricing_sources(spark, [row])
    assert [r["rate"] for r in tiers.package_rates(src, AS_OF).collect()] == [Decimal("2.35")]


def test_empty_package_gives_null_code_and_rate(spark):
    row = contract(1, 3, package_items=[])
    rows = tiers.package_rates(pricing_sources(spark, [row]), AS_OF).collect()
    assert [(r["procedure_code"], r["rate"]) for r in rows] == [(None, None)]


def test_range_bounds_are_inclusive_text(spark):
    procs = [
        dict(procedure_id=20, procedure_code="2.01.01.001", description="low", inactive="N"),
        dict(procedure_id=21, procedure_code="2.01.01.005", description="high", inactive="N"),
        dict(procedure_id=22, procedure_code="2.01.01.006", description="past", inactive="N"),
    ]
    items = [list_item(200, 20), list_item(201, 21), list_item(202, 22)]
    row = contract(1, 5, code_from="2.01.01.001", code_to="2.01.01.005")
    reversed_row = contract(2, 5, provider_id=1, code_from="2.01.01.005", code_to="2.01.01.001")
    src = pricing_sources(spark, [row, reversed_row], items=items, procedures=procs)
    codes = sorted(r["procedure_code"] for r in tiers.range_rates(src, AS_OF).collect())
    assert codes == ["2.01.01.001", "2.01.01.005"]


def test_range_join_compares_codes_as_text(spark):
    from ratebook.operators.ranges import expand_code_ranges

    contracts = spark.createDataFrame(
        [(1, 7, "2.01.01.001", "2.01.01.005"), (2, 7, "2.01.01.005", "2.01.01.001"),
         (3, 8, "0", "9"), (4, None, "0", "9"), (5, 7, None, "9"), (6, 7, "2.01.01.001", "2.01.01.001"),
         (7, 7, "2", "2.01.01.005"), (8, 7, "2.01.01.005", "é"), (9, 7, "", "2.0")],
        "contract_id int, price_list_id int, code_from string, code_to string",
    )
    codes = ["2.01.01.001", "2.01.01.005", "2.01.01.006", None, "2.01.01.002", "10", "ab", "ß", "2.0"]
    lists = [7, 7, 7, 7, 9, 7, 7, 7, 7]
    items = spark.createDataFrame(
        [(100 + k, p, c) for k, (p, c) in enumerate(zip(lists, codes))] + [(100, 7, "2.01.01.001")],
        "item_id int, item_price_list_id int, procedure_code string",
    )
    procedures = spark.createDataFrame([(c,) for c in codes], "procedure_code string")
    found = sorted((r["contract_id"], r["item_id"]) for r in expand_code_ranges(contracts, items, procedures).collect())
    expected = sorted(
        (c.contract_id, i.item_id) for c in contracts.collect() for i in items.collect()
        if c.price_list_id == i.item_price_list_id and None not in (c.code_from, i.procedure_code)
        and c.code_from.encode() <= i.procedure_code.encode() <= c.code_to.encode()
    )
    assert found == expected and len(found) > 10
