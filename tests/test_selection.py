"""Measures under a selection, and reports made from a loaded model."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal
from statistics import mean, median

import pytest

from ratebook import catalog
from ratebook.plans import measures
from ratebook.plans import model as md
from ratebook.plans.selection import Selection, selection_kpis, slice_model
from tests.builders import frame, provider
from tests.conftest import data_dir
from tests.test_measures import BILL_SCHEMA, RATE_SCHEMA

# provider, procedure, regime, negotiation type, rate
RATES = [
    (1, "A", "AMB", "CONTA ABERTA", 10), (1, "A", None, "PACOTE", 30), (1, "B", None, "CONTA ABERTA", 50),
    (2, "A", "AMB", "CONTA ABERTA", 40), (2, None, "AMB", "PACOTE", 7), (3, "B", "AMB", "CONTA ABERTA", 90),
    (4, "A", None, "CONTA ABERTA", 1), (5, "A", None, "CONTA ABERTA", 2),
]
# provider, procedure, year, month, quantity, amount; provider 6 has no rates and provider 5 bills nothing
BILLED = [(1, "A", 2024, 5, 2, 20), (1, "B", 2024, 6, 1, 45), (2, "A", 2024, 6, 3, 99), (3, "C", 2024, 5, 1, 5),
          (4, "A", 2024, 5, 1, 1), (6, "A", 2024, 5, 4, 8)]
STATES = {1: "SP", 2: "RJ", 3: None, 4: "SP", 5: "SP", 6: "MG"}
SPECIALTIES = [(1, "CARDIO"), (1, "PED"), (2, "PED"), (4, "CARDIO"), (6, "DERMA")]


@pytest.fixture(scope="module")
def facts(spark):
    rates = spark.createDataFrame(
        [(p, c, None, None, "ADULTO", g, 1, n, Decimal(r)) for p, c, g, n, r in RATES], RATE_SCHEMA)
    billing = spark.createDataFrame(
        [(p, c, None, "ADULTO", y, m, "AMB", Decimal(q), Decimal(a)) for p, c, y, m, q, a in BILLED], BILL_SCHEMA)
    providers = frame(spark, "providers", [provider(p, state=s) for p, s in STATES.items()])
    return rates, billing, providers, spark.createDataFrame(SPECIALTIES, "provider_id long, specialty string")


def kept(values, value):
    return values is None or value in values


def plain(s: Selection) -> dict:
    """The same measures by plain loops over the rows."""
    own = defaultdict(list)
    for p, name in SPECIALTIES:
        own[p].append(name)
    billed = {row[0] for row in BILLED}
    chosen = {
        p for p, state in STATES.items()
        if kept(s.provider_ids, p) and kept(s.states, state)
        and (s.specialties is None or set(own[p]) & set(s.specialties))
        and {"Sim": p in billed, "Não": p not in billed, "Todos": True}[s.production]
    }
    means, volume = defaultdict(lambda: defaultdict(list)), defaultdict(lambda: [0, 0])

    def cells(p, code):
        return [("ALL", "ALL"), ("STATE", STATES[p]), ("PROCEDURE", code), *[("SPECIALTY", x) for x in own[p]]]

    for p, code, regime, kind, rate in RATES:
        if p in chosen and kept(s.procedure_codes, code) and kept(s.regimes, regime) and kept(s.negotiation_types, kind):
            for cell in [*cells(p, code), ("REGIME", regime), ("NEGOTIATION_TYPE", kind)]:
                means[cell][p].append(rate)
    for p, code, year, month, qty, amount in BILLED:
        if p in chosen and kept(s.procedure_codes, code) and kept(s.months, f"{year}-{month:02}"):
            for cell in cells(p, code):
                volume[cell][0] += qty
                volume[cell][1] += amount
    out = {}
    for cell in {*means, *volume}:
        by = [mean(v) for v in means[cell].values()]
        rows = [r for v in means[cell].values() for r in v]
        stats = (mean(rows), min(by), mean(by), median(by), max(by)) if by else (None,) * 5
        paid = tuple(volume[cell]) if cell[0] not in ("REGIME", "NEGOTIATION_TYPE") else (None, None)
        out[cell] = (len(by), *stats, sum(b > mean(by) for b in by), *paid)
    return out


@pytest.mark.parametrize("chosen", [
    Selection(production="Todos"),
    Selection(),
    Selection(production="Não"),
    Selection(states=["SP", None], procedure_codes=["A", "C"]),
    Selection(specialties=["PED"], regimes=["AMB"]),
    Selection(specialties=["PED", "DERMA"], months=["2024-05"], production="Todos"),
    Selection(provider_ids=[1, 4, 5], negotiation_types=["PACOTE"], regimes=[None], production="Todos"),
    Selection(procedure_codes=[None]),
    Selection(states=["XX"]),
])
def test_selection_equals_plain_loops(facts, chosen):
    found = {}
    for r in selection_kpis(chosen, *facts).collect():
        assert (r.dimension, r.value) not in found
        found[r.dimension, r.value] = tuple(r)[2:]
    expected = plain(chosen)
    assert found.keys() == expected.keys()
    for cell, row in expected.items():
        assert [None if v is None else float(v) for v in found[cell]] == pytest.approx(
            [None if v is None else float(v) for v in row]), cell


def test_slices(facts):
    card = {r.procedure_code: r for r in slice_model(Selection(states=["SP"], production="Todos"), *facts).collect()}
    assert card.keys() == {"A", "B"}
    assert (card["A"].providers, card["A"].lowest_provider, card["A"].highest_provider) == (3, "Provider 4", "Provider 1")
    packages = slice_model(Selection(negotiation_types=["PACOTE"], specialties=["CARDIO"]), *facts).collect()
    assert [(r.procedure_code, r.network_mean) for r in packages] == [("A", 30)]


def test_reports_come_from_one_load(spark, scratch):
    location = f"{data_dir()}/sf0.001"
    counts = {r.report: r.rows for r in catalog.publish_reports(spark, location, target=scratch).collect()}
    assert counts.keys() == md.REPORTS.keys()
    for name in md.REPORTS:
        fresh, stored = getattr(catalog, name)(spark, location), md.read_report(spark, scratch, name)
        assert stored.columns == fresh.columns and stored.count() == counts[name]
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, fresh.collect())), name
    # The reports need no raw extract: the plan reads model tables only.
    plan = md.REPORTS["rate_by_state"](md.LoadedModel(spark, scratch))
    assert all(scratch in path for path in plan.inputFiles())
    assert {r.report: r.rows for r in md.publish_reports(spark, scratch).collect()} == counts


def test_a_later_session_finds_the_model_folder(spark, scratch):
    assert md.default_target(spark, "x").startswith(spark.sparkContext.getCheckpointDir())
    spark.conf.set("spark.ratebook.model.dir", scratch)
    try:
        assert md.default_target(spark, "x/") == md.default_target(spark, "x")
        assert md.default_target(spark, "x").startswith(f"{scratch}/")
    finally:
        spark.conf.unset("spark.ratebook.model.dir")


def test_statistics_of_a_selection_are_stored_small(spark, facts, monkeypatch):
    stored = []
    monkeypatch.setattr(measures, "materialize", lambda df: stored.append(df.count()) or df)
    out = selection_kpis(Selection(production="Todos"), *facts)
    priced = out.filter("providers > 0").count()
    assert stored == [priced]
