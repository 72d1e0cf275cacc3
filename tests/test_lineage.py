"""Sources of rates and outcomes of contracts, in hand-worked cases and on small extracts."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratebook import catalog
from ratebook.plans import lineage
from ratebook.plans.rates import dealt_rates, resolved_rates
from ratebook.sources import tables
from tests.builders import (
    AS_OF, BASE_UNITS, FUTURE, PAST, contract, list_item, pricing_sources, procedure, provider, unit,
)
from tests.conftest import data_dir

PROCEDURES = [procedure(10, "2.01.01.001"), procedure(11, "2.01.01.002"), procedure(12, "1.01.01.012"),
              procedure(13, "2.01.01.003", inactive="S")]


def test_every_source_of_a_rate_gets_a_row(spark):
    units = [*BASE_UNITS, unit(9, 1, "FEE", 2.5), unit(8, 2, "COST", 1.5, valid_to=PAST)]
    rows = [
        contract(1, 1), contract(1, 1), contract(2, 1),  # re-delivered, and another contract at the same rate
        contract(3, 4),  # loses the key to tier 1
        contract(4, 5, code_from="2.01.01.002", code_to="2.01.01.002", film_table_id=77),  # a table without versions
    ]
    src = pricing_sources(spark, rows, units=units, procedures=PROCEDURES,
                          items=[list_item(100), list_item(101, 11), list_item(102, 11), list_item(102, 11)])
    found = sorted((r.contract_id, r.item_id or 0, r.fee_version_id, r.cost_version_id, r.film_version_id or 0, r.min_priority)
                   for r in lineage.rate_key_lineage(src, AS_OF).collect())
    # Both fee versions lead to the same rate and are told apart; so are equal list items.
    assert found == [(c, 0, fee, 2, 3, 1) for c in (1, 2) for fee in (1, 9)] + [
        (4, item, fee, 2, 0, 5) for item in (101, 102) for fee in (1, 9)]


def test_package_lineage_has_no_film_version(spark):
    row = lineage.rate_key_lineage(pricing_sources(spark, [contract(5, 3)]), AS_OF).first()
    assert (row.contract_id, row.fee_version_id, row.cost_version_id, row.film_version_id, row.rate) == (
        5, 1, 2, None, Decimal(31))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lineage_explains_exactly_the_resolved_rates(spark, folder):
    location = f"{data_dir()}/{folder}"
    traced = catalog.rate_key_lineage(spark, location)
    resolved = catalog.resolved_rates(spark, location)
    shared = [c for c in resolved.columns if c in traced.columns]
    assert len(shared) == 8
    assert set(traced.select(*shared).collect()) == set(resolved.select(*shared).collect())
    assert traced.count() == traced.distinct().count()


OUTCOMES = {
    "TIER": [contract(1, 6), contract(2, 0)],
    "DATES": [contract(3, 1, valid_from=None), contract(4, 2, valid_to=PAST), contract(5, 3, valid_to=AS_OF),
              contract(6, 4, valid_to=FUTURE), contract(7, 5, valid_to=FUTURE)],
    "PROVIDER": [contract(8, 1, provider_id=2), contract(9, 5, provider_id=3), contract(10, 1, provider_id=None),
                 contract(32, 3, provider_id=3)],
    "PROCEDURE": [contract(11, 1, procedure_id=99), contract(12, 4, procedure_id=None),
                  contract(13, 5, code_from="3", code_to="4"), contract(14, 2, code_from="2.9", code_to="2.0"),
                  contract(15, 5, code_from="2.01.01.003", code_to="2.01.01.003")],
    "UNIT_VALUES": [contract(16, 1, fee_table_id=4), contract(17, 2, film_table_id=77), contract(18, 5, fee_table_id=5),
                    contract(19, 3, package_items=[dict(generated_procedure_id=10, fee_table_id=4, cost_table_id=2)])],
    "SPECIALTY": [contract(20, 4, procedure_id=12, occupation=" ")],
    "NO_RATE": [contract(21, 1, fee_pct=None), contract(22, 3, package_items=[]),
                contract(23, 2, fee_qty=None, fee_pct=None), contract(24, 1, fee_table_id=78)],
    "OVERRIDDEN": [contract(25, 4), contract(26, 5, code_from="2.01.01.001", code_to="2.01.01.001")],
    "APPLIES": [contract(27, 1), contract(28, 1), contract(28, 1), contract(29, 1, provider_id=3),
                contract(30, 5, provider_id=4), contract(31, 2, regime_code=6, code_from="2.01.01.003", code_to="2.01.01.003")],
}


def test_each_outcome(spark):
    units = [*BASE_UNITS, unit(4, 4, "FEE", 1, valid_to=PAST), unit(5, 5, "FEE", 1, valid_to=FUTURE)]
    providers = [provider(1), provider(2, category=9), provider(3), provider(4)]
    holds = [dict(hold_id=1, provider_id=3, hold_kind="LEAVE", valid_from=PAST, valid_to=PAST),
             dict(hold_id=2, provider_id=3, hold_kind="LEAVE", valid_from=PAST, valid_to=None)]
    src = pricing_sources(spark, [c for group in OUTCOMES.values() for c in group], units=units, providers=providers, holds=holds, procedures=PROCEDURES,
                          items=[list_item(100), list_item(101, 11), list_item(102, 13)])
    found = lineage.contract_outcomes(src, AS_OF).collect()
    expected = {c["contract_id"]: name for name, group in OUTCOMES.items() for c in group}
    assert {r.contract_id: r.outcome for r in found} == expected and len(found) == len(expected)
    by_id = {r.contract_id: (r.rate_keys, r.winning_keys) for r in found}
    assert by_id[27] == (1, 1) and by_id[25] == (1, 0) and by_id[30] == (2, 2) and by_id[20] == (0, 0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outcomes_agree_with_the_lineage(spark, folder):
    location = f"{data_dir()}/{folder}"
    outcomes = catalog.contract_outcomes(spark, location).collect()
    applied = {r.contract_id for r in catalog.rate_key_lineage(spark, location).select("contract_id").distinct().collect()}
    assert {r.contract_id for r in outcomes if r.outcome == "APPLIES"} == applied
    assert len(outcomes) == catalog.read_sources(spark, location).rate_contracts.select("contract_id").distinct().count()


def test_tasks_hold_no_more_contracts_as_these_grow(spark, monkeypatch):
    monkeypatch.setattr(tables, "CONTRACTS_PER_TASK", 2)
    src = pricing_sources(spark, [contract(c, 1, provider_id=c) for c in range(40)])
    assert src.contract_partitions == 20
    plan = resolved_rates(src, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert ", 20), REPARTITION_BY_NUM" in plan


def test_contracts_of_a_large_provider_are_priced_in_several_tasks(spark, monkeypatch):
    providers = [provider(1), provider(2)]
    procedures = [procedure(100 + k, f"{k}.01.01.01{k}") for k in range(1, 9)]
    items = [list_item(100 + k, 100 + k) for k in range(1, 9)]
    wide = dict(code_from="1", code_to="9")
    held = [contract(k, 4, procedure_id=100 + k) for k in range(1, 9)] + [contract(20, 5, **wide), contract(21, 2, **wide)]
    src = pricing_sources(spark, [*held, contract(30, 5, provider_id=2, **wide)], providers=providers, procedures=procedures, items=items)
    whole = sorted(map(repr, resolved_rates(src, AS_OF).collect()))
    assert len(whole) >= 16 and src.crowded_providers == ()

    monkeypatch.setattr(tables, "CONTRACTS_PER_TASK", 3)
    src = src.with_table("unit_tables", src.unit_tables)
    assert src.crowded_providers == (1,)
    rates = dealt_rates(src, AS_OF)
    parts = rates.filter("provider_id = 1").select(F.spark_partition_id()).distinct().count()
    assert parts > 1
    assert sorted(map(repr, resolved_rates(src, AS_OF).collect())) == whole
