"""Prices beside those of other providers and contracts, and late payments; all values are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from ratebook.operators import ranking
from ratebook.operators.materialize import materialize
from ratebook.operators.ranking import count_below
from ratebook.plans import comparisons, forecast, reports
from tests.builders import AS_OF, D, contract, pricing_sources, provider, sources

RATE = "provider_id long, procedure_code string, rate decimal(18,6)"
BILLED = "provider_id long, procedure_code string, paid_qty decimal(18,2)"


def element(procedure_id, fee_qty):
    return dict(generated_procedure_id=procedure_id, fee_qty=D(fee_qty), cost_qty=D(0), fee_table_id=1, cost_table_id=2)


def test_package_beside_its_items(spark):
    package = contract(1, 3, package_items=[element(10, 4), element(10, 4), element(11, 8), element(99, 1)])
    src = pricing_sources(spark, [
        package, package,  # delivered twice
        contract(2, 3, package_items=None),
        contract(3, 3, package_items=[element(10, 1000)]),  # another package must not count as an item price
        contract(4, 4),  # procedure 10 at 10 * 2.5 * 0.8 + 4 * 1.5 * 0.5 + 2 * 20 = 63
        contract(5, 3, provider_id=8),
    ])
    rows = {r["contract_id"]: tuple(r)[2:] for r in comparisons.package_vs_itemised(src, AS_OF).collect()}
    assert rows == {1: (4, 2, 20, 126, -106), 2: (0, 0, None, None, None), 3: (1, 1, 2500, 63, 2437)}


def test_cheapest_provider_of_the_city(spark):
    src = sources(spark, providers=[
        provider(1), provider(2, city=" campinas ", state="sp"), provider(3), provider(4, city="Santos"),
        provider(5, blocked_at=datetime(2021, 1, 1)), provider(6), provider(7, city=" "), provider(8, city=None),
    ])
    rates = spark.createDataFrame(
        [(1, "A", D(10)), (2, "A", D(4)), (3, "A", D(4)), (4, "A", D(1)), (5, "A", D(1)), (6, "A", D(0)), (7, "A", D(9)), (8, "A", D(8))],
        RATE,
    )
    billing = spark.createDataFrame([(1, "A", D(2)), (1, "A", D(1)), (3, "A", D(5)), (7, "A", D(1)), (6, "A", D(0)), (1, "B", D(1))], BILLED)
    out = comparisons.cheaper_nearby_providers(src, rates, billing, AS_OF).collect()
    assert {r["provider_id"]: tuple(r)[2:] for r in out} == {
        1: (3, 10, 2, 2, 4, 18), 3: (5, 4, 0, None, None, 0), 7: (1, 9, 0, None, None, 0)
    }
    assert len(out) == 3


def test_counts_below_are_exact_in_cut_groups(spark):
    rows = [(k % 3 or None, D(k * 7 % 40), None if k % 11 == 0 else k % 2 == 0) for k in range(400)]
    df = spark.createDataFrame(rows, "g int, v decimal(18,6), c boolean")
    for bucket_rows in (20, 1000):
        out = count_below(df, ["g"], "v", "c", "n", buckets=8, bucket_rows=bucket_rows).collect()
        assert sorted((str(r.g), r.v, r.n) for r in out) == sorted(
            (str(g), v, sum(1 for h, w, c in rows if h == g and w < v and c)) for g, v, _ in rows
        )


def test_price_index_compares_like_procedures(spark):
    rates = spark.createDataFrame(
        [(1, "A", D(10)), (2, "A", D(30)), (1, "B", D(100)), (3, "B", D(100)), (3, "C", D(7)), (4, "C", D(7))], RATE
    )
    billing = spark.createDataFrame([(1, "A", D(3)), (9, "B", D(1)), (9, "X", D(4)), (9, "C", None)], BILLED)
    rows = {r[0]: tuple(r)[1:] for r in comparisons.provider_price_index(rates, billing).collect()}
    # Provider 1: (3 * 10 + 100) / (3 * 20 + 100); provider 4 prices no billed procedure.
    assert rows == {1: (2, 81.25, 0.5), 2: (1, 150.0, 0.375), 3: (1, 100.0, 0.125)}


def test_nearest_rate_of_unmatched_billing(spark):
    key = "provider_id long, procedure_code string, occupation_norm string, age_band string"
    rates = spark.createDataFrame(
        [(1, "A", "x", "PED", D(1)), (1, "A", "x", "PED", D(2)), (1, "A", "y", "ADULTO", D(8)), (1, "B", None, "PED", D(5))],
        f"{key}, rate decimal(18,6)",
    )
    billed = [
        (1, "A", "x", "ADULTO"), (1, "A", None, "ADULTO"), (1, "B", "x", "ADULTO"), (1, "B", None, "ADULTO"),
        (1, "C", None, "ADULTO"), (2, "A", "x", "PED"), (3, "A", "x", "PED"), (1, "A", "y", "ADULTO"),
    ]
    billing = spark.createDataFrame([(*k, D(1), D(2)) for k in billed], f"{key}, paid_qty decimal(18,2), paid_amount decimal(18,2)")
    contracts = spark.createDataFrame([(1,), (1,), (2,), (None,)], "provider_id long")
    out = reports.billing_link_causes(rates, billing, contracts).collect()
    assert {tuple(r)[:4]: tuple(r)[6:] for r in out} == {
        billed[0]: ("AGE_BAND", Decimal("1.5")), billed[1]: ("OCCUPATION", 8), billed[2]: ("BOTH", 5),
        billed[3]: ("AGE_BAND", 5), billed[4]: ("PROCEDURE", None), billed[5]: ("NO_RATE", None), billed[6]: ("NO_CONTRACT", None),
    }
    assert len(out) == 7


def test_late_payments_are_foreseen(spark, monkeypatch):
    def forecasts(*received):
        """Lines of 100 each: served in December, January and February, received as given."""
        rows = [(datetime(2023, 12, 5), r) for r in received[0]] + [(datetime(2024, 1, 31, 9), r) for r in received[1]]
        rows += [(datetime(2024, 2, 29, 23), r) for r in received[2]]
        lines = spark.createDataFrame(
            [(s, r, D(1), D(100)) for s, r in rows],
            "service_at timestamp_ntz, received_at timestamp_ntz, paid_qty decimal(18,2), paid_amount decimal(18,2)",
        )
        monkeypatch.setattr(forecast, "paid_lines", lambda *_, **__: lines)
        out = forecast.paid_completion_forecast(sources(spark), AS_OF).collect()
        assert len(out) == 12
        return {r["month"]: (r["paid_amount"], r["forecast_amount"]) for r in out if r["paid_amount"]}

    dec, jan, feb, mar = (datetime(2023, 12, 9), datetime(2024, 1, 9), datetime(2024, 2, 9), datetime(2024, 3, 1))
    # One month late: (2 + 2) / (1 + 1) = 2; two months late: 3 / 2.  March has not closed.
    assert forecasts([dec, jan, feb, mar], [None, feb], [feb]) == {12: (300, 300), 1: (200, 300), 2: (100, 300)}
    # A claim received before its service is not late, and without late claims forecasts equal payments.
    assert forecasts([dec, dec], [dec], [None, feb]) == {12: (200, 200), 1: (100, 100), 2: (200, 200)}


def test_small_groups_are_not_counted_in_cells(spark, monkeypatch):
    stored = []

    def keep(df):
        stored.append(materialize(df))
        return stored[-1]

    monkeypatch.setattr(ranking, "materialize", keep)
    df = spark.range(300).selectExpr("if(id < 280, 1, id) as g", "cast(id % 7 as decimal(18,6)) as v", "id % 2 = 0 as c")
    found = count_below(df, ["g"], "v", "c", "n", buckets=8, bucket_rows=50)
    assert {r.g for part in stored for r in part.select("g").collect()} == {1}
    rows = df.collect()
    expected = sorted((r.g, r.v, sum(o.c and o.g == r.g and o.v < r.v for o in rows)) for r in rows)
    assert sorted((r.g, r.v, r.n) for r in found.collect()) == expected


def test_rates_meet_volumes_where_they_lie(spark, monkeypatch):
    plans = []

    def keep(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(comparisons, "materialize", keep)
    rates = spark.createDataFrame([(1, "A", D(10)), (2, "A", D(5)), (1, None, D(7))], RATE).repartition(4, "provider_id")
    billing = spark.createDataFrame([(1, "A", D(3)), (1, None, D(2))], BILLED)
    src = sources(spark, providers=[provider(1), provider(2)])
    found = comparisons.cheaper_nearby_providers(src, rates, billing, AS_OF).collect()
    assert {(r.procedure_code, r.paid_qty, r.cheapest_provider_id, r.saving) for r in found} == {
        ("A", D(3), 2, D(15)), (None, D(2), None, D(0))
    }
    assert "hashpartitioning(coalesce(provider_id" not in plans[0]
