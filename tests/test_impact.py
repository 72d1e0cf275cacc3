"""Money effects of rates, on hand-worked cases; all values are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ratebook import catalog
from ratebook.config import DEFAULT_AS_OF
from ratebook.operators.joins import keep_pairs
from ratebook.plans import impact
from ratebook.plans.rates import resolved_rates
from ratebook.plans.tiers import candidate_rates, dealt_candidates
from ratebook.sources import tables
from ratebook.sources.schemas import CANDIDATE_COLUMNS
from ratebook.sources.tables import read_sources
from tests.builders import AS_OF, BASE_UNITS, PAST, D, contract, list_item, pricing_sources, procedure, provider, unit
from tests.conftest import data_dir

RATE = "provider_id long, procedure_code string, rate decimal(18,6)"
BILLED = "provider_id long, procedure_code string, paid_qty decimal(18,2), paid_amount decimal(18,2)"


def test_repricing_keeps_every_billed_pair(spark):
    billing = spark.createDataFrame(
        [(1, "A", D(2), D(50)), (1, "A", D(1), D(20)), (2, "A", D(1), D(9)), (3, None, D(4), None), (4, "B", D(1), D(1))],
        BILLED,
    )
    old = spark.createDataFrame([(1, "A", D(10)), (1, "A", D(20)), (2, "A", D(9))], RATE)
    new = spark.createDataFrame([(1, "A", D("16.000001")), (3, None, D(7))], RATE)
    rows = {r["provider_id"]: r for r in impact.repricing_impact(billing, old, new).collect()}
    assert {k: r["status"] for k, r in rows.items()} == {1: "KEPT", 2: "LOST", 3: "GAINED", 4: "UNPRICED"}
    assert rows[1]["impact"] == Decimal("3.000003") and rows[1]["old_cost"] == 45
    assert rows[3]["new_cost"] == 28 and rows[3]["impact"] is None


def test_line_on_a_bound_is_within(spark):
    lines = spark.createDataFrame(
        [(1, 1, "A", D(2), D(20)), (2, 1, "A", D(2), D("30.01")), (3, 1, "A", D(2), D(19)), (4, 1, "A", D(0), D(5)), (5, 1, "B", D(1), D(5))],
        f"line_id long, {BILLED}",
    )
    rates = spark.createDataFrame([(1, "A", D(10)), (1, "A", D(15))], RATE)
    rows = {r["line_id"]: (r["verdict"], r["overpaid"]) for r in impact.claim_price_check(lines, rates).collect()}
    assert rows == {
        1: ("WITHIN", 0), 2: ("ABOVE", D("0.01")), 3: ("BELOW", 0), 4: ("UNCHECKED", None), 5: ("UNCHECKED", None)
    }


def test_change_drivers_add_up(spark, monkeypatch):
    from datetime import datetime

    lines = spark.createDataFrame(
        [
            (1, "A", datetime(2023, 5, 1), D(10), D(100)), (1, "A", datetime(2024, 5, 1), D(10), D(120)),
            (2, "A", datetime(2023, 12, 31, 18), D(10), D(300)), (2, "A", datetime(2024, 5, 1), D(20), D(600)),
            (1, "B", datetime(2024, 5, 1), D(1), D(7)),
        ],
        "provider_id long, procedure_code string, service_at timestamp_ntz, paid_qty decimal(18,2), paid_amount decimal(18,2)",
    )
    monkeypatch.setattr(impact, "paid_lines", lambda *_, **__: lines)

    class Lines:
        def once(self, *_, **__):
            return lines

    def drivers(full_last_day):
        out = impact.paid_change_drivers(Lines(), datetime(2024, 1, 1), datetime(2025, 1, 1), full_last_day)
        return {r["procedure_code"]: tuple(r)[5:] for r in out.collect()}

    # 10 more units at 20 each; provider 1 charges 20 more; the rest is a shift to the dearer provider.
    assert drivers(True) == {"A": (320, 200, 20, 100), "B": (7, 7, 0, 0)}
    # Without the evening of the last day, provider 2 is new.
    assert drivers(False)["A"] == (620, 200, 20, 400)


def _repriced(src, billing, table, factor):
    """The impact of one table, from pricing every contract again with its raised values."""
    raised = F.when(F.col("table_id") == table, F.col("unit_value") * F.lit(factor)).otherwise(F.col("unit_value"))
    later = src.with_table("unit_values", src.unit_values.withColumn("unit_value", raised.cast("decimal(17,8)")))
    out = impact.repricing_impact(billing, resolved_rates(src, AS_OF), resolved_rates(later, AS_OF))
    changed = out.filter("status = 'KEPT' and old_rate <> new_rate").collect()
    return (
        len({r["provider_id"] for r in changed}), sum(r["paid_qty"] or 0 for r in changed), sum(r["impact"] or 0 for r in changed)
    )


def test_unit_values_raised_one_table_at_a_time(spark):
    src = pricing_sources(
        spark,
        [
            contract(1, 4), contract(2, 4, occupation="a"), contract(3, 1, provider_id=2), contract(4, 5), contract(5, 3, provider_id=3),
            # Priced without the fee table; now equal to contract 7, but not once its table is raised.
            contract(6, 4, provider_id=4, fee_qty=D(0), cost_qty=D(0)),
            contract(7, 4, provider_id=4, fee_qty=D(0), cost_qty=D(0), film_table_id=4),
            contract(8, 4, provider_id=4, fee_qty=D(0), cost_qty=D(0), film_qty=D(1)),
            # Consultations whose blank occupations become equal rows, each of which weighs.
            *(contract(9 + k, 4, procedure_id=12, occupation=o, fee_qty=D(k + 1)) for k, o in enumerate((None, "", "a"))),
        ],
        units=[*BASE_UNITS, unit(4, 4, "FILM", 20), unit(5, 4, "FILM", None), unit(6, 5, "FEE", 3)],
        providers=[provider(k) for k in range(1, 5)],
        specialties=[dict(link_id=1, provider_id=1, specialty_id=1, specialty="CARDIOLOGIA", valid_from=PAST)],
        items=[list_item(100), list_item(101, 11)],
    )
    billing = spark.createDataFrame(
        [(p, c, D(q), None) for p in range(1, 5) for c, q in (("2.01.01.001", p), ("2.01.01.002", 3), ("1.01.01.012", 0.5))]
        + [(1, "2.01.01.001", None, None)],
        BILLED,
    )
    out = {r["table_id"]: tuple(r)[1:] for r in impact.unit_value_impact(src, billing, AS_OF, 5).collect()}
    assert set(out) == {1, 2, 3, 4, 5} and out[5] == (None, 0, 0, 0) and out[1][0] == "FEE"
    for table in (1, 2, 3, 4):
        assert out[table][1:] == _repriced(src, billing, table, D("1.05")), table
    assert all(out[t][3] > 0 for t in (1, 2, 3, 4))
    assert {tuple(r)[2:] for r in impact.unit_value_impact(src, billing, AS_OF, 0).collect()} == {(0, 0, 0)}


def test_raised_unit_values_of_an_extract(spark):
    location = f"{data_dir()}/odd"
    src, as_of = read_sources(spark, location), DEFAULT_AS_OF
    billing = catalog.billing_summary(spark, location).checkpoint()
    out = {r["table_id"]: tuple(r)[2:] for r in catalog.unit_value_impact(spark, location).collect()}
    assert len(out) == src.unit_values.select("table_id").distinct().count()
    table = max(out, key=lambda t: out[t][2])
    raised = F.when(F.col("table_id") == table, F.col("unit_value") * F.lit(D("1.05"))).otherwise(F.col("unit_value"))
    later = src.with_table("unit_values", src.unit_values.withColumn("unit_value", raised.cast("decimal(17,8)")))
    both = impact.repricing_impact(billing, resolved_rates(src, as_of), resolved_rates(later, as_of))
    changed = both.filter("old_rate <> new_rate")
    assert out[table] == tuple(changed.selectExpr("count(distinct provider_id)", "sum(paid_qty)", "sum(impact)").first())


def test_specialty_medians_need_no_ranks(spark, monkeypatch):
    rates = spark.createDataFrame([(p, "A", D(r)) for p, r in ((1, 10), (2, 20), (3, 50), (4, 60))],
                                  "provider_id long, procedure_code string, rate decimal(18,6)")
    links = spark.createDataFrame([(p, "X") for p in (1, 2, 3, 4)], "provider_id long, specialty string")
    stored = []
    monkeypatch.setattr(impact, "materialize", lambda df: stored.append(df.count()) or df)
    gaps = {r.provider_id: (r.network_median, r.gap, r.providers) for r in impact.specialty_rate_gap(rates, links).collect()}
    assert gaps[1] == (D(35), D(-25), 4) and gaps[4] == (D(35), D(25), 4)
    # Beside the rates compared, one small row per specialty and procedure is written.
    assert stored == [4, 1]


def test_pairs_are_kept_without_moving_the_rows(spark):
    rows = spark.createDataFrame([(1, "A"), (1, "B"), (1, None), (2, "A"), (2, None), (3, "A")], "p long, c string")
    pairs = spark.createDataFrame([(1, "A"), (1, None), (2, "B"), (2, "A"), (None, "A")], "p long, c string")
    dealt = rows.repartition(7, "p")
    kept = keep_pairs(dealt, pairs.hint("merge"), "p", "c")
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "A"), (1, None), (2, "A")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = keep_pairs(dealt, pairs, "p", "c")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The rows are dealt out once, and the pairs are brought to them.
    assert plan.count("Exchange hashpartitioning") == 2


def test_only_rates_of_wanted_pairs_are_made_distinct(spark, monkeypatch):
    procedures = [procedure(10, "2.01.01.001"), procedure(11, "2.02.01.002")]
    held = [contract(1, 5), contract(2, 4, procedure_id=11), contract(3, 5, provider_id=2), contract(4, 1), contract(5, 3)]
    src = pricing_sources(spark, held, providers=[provider(1), provider(2)], procedures=procedures,
                          items=[list_item(100), list_item(101, 11)])
    pairs = spark.createDataFrame([(1, "2.01.01.001"), (2, "2.02.01.002"), (3, "2.01.01.001")], "provider_id long, procedure_code string")
    expected = sorted(map(repr, candidate_rates(src, AS_OF).join(pairs, pairs.columns, "left_semi").select(*CANDIDATE_COLUMNS).collect()))
    assert len(expected) == 4
    for most in (tables.CONTRACTS_PER_TASK, 2):
        monkeypatch.setattr(tables, "CONTRACTS_PER_TASK", most)
        fresh = src.with_table("rate_contracts", src.rate_contracts)
        found = dealt_candidates(fresh, AS_OF, pairs).select(*CANDIDATE_COLUMNS).collect()
        assert sorted(map(repr, found)) == expected
