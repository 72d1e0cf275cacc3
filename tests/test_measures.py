"""Two-level network measures, production flags, ranks and the fact link."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratebook.operators.materialize import materialize
from ratebook.operators.ranking import median_within, rank_within
from ratebook.plans import measures, reports
from tests.builders import frame, provider

RATE_SCHEMA = (
    "provider_id bigint, procedure_code string, occupation string, occupation_norm string, "
    "age_band string, regime string, min_priority int, negotiation_type string, rate decimal(18,6)"
)
BILL_SCHEMA = (
    "provider_id bigint, procedure_code string, occupation string, age_band string, year int, "
    "month int, regime string, paid_qty decimal(18,2), paid_amount decimal(18,2)"
)


def rate_rows(spark, values):
    rows = [(pid, "2.01.01.001", None, None, "ADULTO", None, 1, "CONTA ABERTA", Decimal(v))
            for pid, vs in values.items() for v in vs]
    return spark.createDataFrame(rows, RATE_SCHEMA)


def names(spark):
    return frame(spark, "providers", [provider(i, provider_name=n) for i, n in enumerate("ABCDE", start=1)])


@pytest.fixture()
def model(spark):
    # Providers A..D with rates 10, 20, 30 / 40 / 90 / 90 for one procedure.
    return rate_rows(spark, {1: [10, 20, 30], 2: [40], 3: [90], 4: [90]})


def test_two_level_measures(spark, model):
    card = measures.network_kpis(model, names(spark)).collect()[0]
    assert card.providers == 4
    assert card.network_mean == pytest.approx(60.0)
    assert card.network_median == pytest.approx(65.0)
    assert card.network_min == pytest.approx(20.0) and card.network_max == pytest.approx(90.0)
    assert card.above_mean == 2
    assert (card.lowest_provider, card.highest_provider) == ("A", "C")
    row_mean = measures.negotiated_rate(model).collect()[0].negotiated_rate
    assert row_mean == pytest.approx(280 / 6)


def test_exact_min_max_and_compare(spark, model):
    assert measures.network_min(model).collect()[0].network_min == Decimal("20.000000")
    assert measures.network_max(model).collect()[0].network_max == Decimal("90.000000")
    pos = {r.provider_id: r.position for r in measures.compare_to_network(model).collect()}
    assert pos == {1: "BELOW", 2: "BELOW", 3: "ABOVE", 4: "ABOVE"}
    equal = rate_rows(spark, {1: [5], 2: [5]})
    assert {r.position for r in measures.compare_to_network(equal).collect()} == {"EQUAL"}
    assert measures.providers_above_mean(equal).collect()[0].above_mean == 0


def test_production_measures(spark, model):
    bill = spark.createDataFrame(
        [(1, "2.01.01.001", None, "ADULTO", 2024, 1, "AMBULATORIAL", Decimal(1), Decimal(10)),
         (2, "9.99.99.999", None, "ADULTO", 2024, 1, "AMBULATORIAL", Decimal(1), Decimal(10))],
        BILL_SCHEMA,
    )
    w = reports.rate_with_production(model, bill, True).collect()[0].rate_with_production
    wo = reports.rate_with_production(model, bill, False).collect()[0].rate_without_production
    assert w == pytest.approx(25.0) and wo == pytest.approx(90.0)
    share = {r.has_production: r.share for r in reports.production_share(model, bill).collect()}
    assert share == {"Sim": pytest.approx(0.5), "Não": pytest.approx(0.5)}


def test_link_aggregates_both_sides(spark):
    rates_df = rate_rows(spark, {1: [10, 20]})
    bill = spark.createDataFrame(
        [(1, "2.01.01.001", None, "ADULTO", 2024, 1, "A", Decimal(1), Decimal(10)),
         (1, "2.01.01.001", None, "ADULTO", 2024, 2, "A", Decimal(2), Decimal(20))],
        BILL_SCHEMA,
    ).withColumn("occupation_norm", F.col("occupation"))
    out = reports.link_facts(rates_df, bill).collect()
    assert len(out) == 1
    assert (out[0].match_status, out[0].paid_amount, out[0].mean_rate) == ("BOTH", Decimal("30.00"), Decimal("15.000000"))


def test_bucketed_rank_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for g in ["p1", "p2", None]:
        n = rnd.randint(1, 400)
        for i in range(n):
            rows.append((g, i, float(rnd.choice([1, 2, 2, 3, 5, 8, 13]) + rnd.choice([0, 0.5]))))
    df = spark.createDataFrame(rows, "g string, t long, v double")
    got = {(r.g, r.t): r.rank for r in rank_within(df, ["g"], "v", "t", buckets=8, bucket_rows=20).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        want.update({(g, r[1]): i + 1 for i, r in enumerate(members)})
    assert got == want
    med = {r.g: r.median for r in median_within(df, ["g"], "v", "t", buckets=8, bucket_rows=20).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(r[2] for r in rows if r[0] == g)
        n = len(vals)
        exact = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert med[g] == pytest.approx(exact)


def test_ranking_breaks_ties_by_provider(spark, model):
    ranks = [(r.rank, r.provider_id) for r in measures.provider_ranking(model, names(spark)).collect()]
    assert sorted(ranks) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_a_stored_result_is_read_by_column(spark):
    stored = materialize(spark.range(3).selectExpr("id", "id * 2 AS twice"))
    assert stored.inputFiles()
    plan = stored.select("twice")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<twice:bigint>" in plan
    assert sorted(tuple(r) for r in stored.collect()) == [(0, 0), (1, 2), (2, 4)]


def test_rows_are_ranked_in_one_shuffle(spark):
    df = spark.range(500).selectExpr("id % 2 as g", "cast(id % 90 as decimal(18,6)) as v", "id as t")
    rows = materialize(df)
    for out in (rank_within(rows, ["g"], "v", "t", buckets=8, bucket_rows=20), median_within(rows, ["g"], "v", "t").limit(500)):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_rows_find_their_bucket_without_a_search(spark):
    df = spark.range(500).selectExpr("id % 2 as g", "cast(id % 90 as decimal(18,6)) as v", "id as t")
    plan = rank_within(materialize(df), ["g"], "v", "t", buckets=8, bucket_rows=20)._jdf.queryExecution().executedPlan()
    assert "lambdafunction" not in plan.toString()
