"""Anomaly scores, expected rates and peer groups on planted cases; all figures are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from decimal import Decimal

from ratebook import catalog
from ratebook.operators.materialize import materialize
from ratebook.plans import analytics
from ratebook.plans.analytics import expected_rate_model, paid_amount_anomalies, provider_peer_clusters
from tests.builders import frame, provider
from tests.conftest import data_dir
from tests.test_measures import RATE_SCHEMA

LINES = (
    "line_id long, provider_id long, procedure_code string, year int, month int, "
    "paid_qty decimal(18,2), paid_amount decimal(18,2)"
)


def test_lines_are_judged_by_procedure_and_provider(spark):
    rnd = random.Random(3)
    rows = [(k, k % 20, "A", 2024, 1, 1, round(100 * math.exp(rnd.gauss(0, 0.1)), 2)) for k in range(400)]
    rows += [(1000 + k, 50, "A", 2024, 1, 1, round(300 * math.exp(rnd.gauss(0, 0.1)), 2)) for k in range(60)]
    rows += [
        (2000, 3, "A", 2024, 1, 2, 1800),  # nine times the usual price, from a provider of usual prices
        (2001, 50, "A", 2024, 1, 1, 3000),  # far beyond even a dear provider's own level
        (2002, 51, "A", 2024, 1, 1, 900),  # the only line of its provider
        (2003, 4, "A", 2024, 1, 0, 50), (2004, 4, "A", 2024, 1, 1, None), (2005, None, None, 2024, 1, 1, 5),
    ]
    lines = spark.createDataFrame([(*r[:5], *(None if v is None else Decimal(str(v)) for v in r[5:])) for r in rows], LINES)
    found = {r.line_id: r for r in paid_amount_anomalies(lines).collect()}
    assert {k for k, r in found.items() if r.is_anomaly} == {2000, 2001, 2002}
    # The dear provider stands out from the procedure, but not from itself.
    assert found[1000].procedure_z > 3.5 > found[1000].provider_z
    assert len(found) == 464 and found[2005].score == 0


def test_rates_far_above_their_expectation(spark):
    rnd = random.Random(5)
    level = {"SP": 1.5, "RJ": 1.0}
    providers = [provider(p, state=("SP", "RJ")[p % 2]) for p in range(60)]
    rows = [
        (p, f"1.{c:02}", Decimal(str(round(10 * (c + 1) * level[providers[p]["state"]] * math.exp(rnd.uniform(-0.1, 0.1)), 4))))
        for p in range(60) for c in range(12)
    ]
    rows += [(7, "1.03", Decimal(400)), (8, "1.04", Decimal(0)), (9, "alone", Decimal(1000))]
    full = [(p, c, None, None, "ADULTO", None, 1, "CONTA ABERTA", r) for p, c, r in rows]
    rates = spark.createDataFrame(full, RATE_SCHEMA)
    specialties = spark.createDataFrame([(1, "X")], "provider_id long, specialty string")
    out = expected_rate_model(rates, frame(spark, "providers", providers), specialties).collect()
    assert len(out) == len(rows)
    assert {(r.provider_id, r.rate) for r in out if r.flagged} == {(7, Decimal(400))}
    assert next(r for r in out if r.procedure_code == "alone").expected_rate is None
    # The model knows that one state is dearer: usual rates lie close to their expectation.
    usual = [abs(math.log(r.ratio)) for r in out if r.ratio and r.rate < 400]
    assert sum(usual) / len(usual) < 0.1
    assert expected_rate_model(rates.limit(0), frame(spark, "providers", providers), specialties).count() == 0


def test_peers_have_like_profiles(spark):
    rows = []
    for p in range(40):
        dear = "1.01" if p % 2 else "2.02"  # half of the providers are dear in one chapter, half in the other
        rows += [(p, f"{chapter}.{c}", 15.0 if chapter == dear else 10.0) for chapter in ("1.01", "2.02") for c in range(20)]
    rows += [(99, f"1.01.{c}", 1e6) for c in range(3)] + [(98, "rare", 5.0), (97, "1.01.1", 0.0)]
    rates = spark.createDataFrame(rows, "provider_id long, procedure_code string, rate double")
    found = {r.provider_id: r.cluster for r in provider_peer_clusters(rates.selectExpr("provider_id", "procedure_code", "cast(rate as decimal(18,6)) rate"), k=4).collect()}
    assert found.keys() == {*range(40), 97, 98, 99}
    assert len({found[p] for p in range(0, 40, 2)}) == len({found[p] for p in range(1, 40, 2)}) == 1
    assert found[0] != found[1] and min(Counter(found.values()).values()) >= 5


def test_no_provider_is_its_own_peer_group(spark):
    found = catalog.provider_peer_clusters(spark, f"{data_dir()}/sf0.01").collect()
    sizes = Counter(r.cluster for r in found)
    assert len(sizes) > 1 and min(sizes.values()) >= 5


def test_expected_rates_leave_rates_with_their_provider(spark, monkeypatch):
    plans = []

    def keep(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(analytics, "materialize", keep)
    rows = [(p, c, None, None, "ADULTO", None, 1, "CONTA ABERTA", Decimal(p + 1)) for p in range(9) for c in "AB"]
    rates = spark.createDataFrame(rows, RATE_SCHEMA).repartition(4, "provider_id")
    specialties = spark.createDataFrame([(1, "X")], "provider_id long, specialty string")
    found = expected_rate_model(rates, frame(spark, "providers", [provider(p) for p in range(9)]), specialties)
    assert found.count() == len(rows)
    assert plans and not any(re.search(r"hashpartitioning\(procedure_code#\d+, provider_id", plan) for plan in plans)
