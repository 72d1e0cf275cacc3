"""Resolution of candidate rates per rate key, and the consultation fallback."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ratebook.plans import rates, reports, tiers
from ratebook.sources.schemas import SCHEMAS
from ratebook.sources.tables import read_sources
from tests.builders import AS_OF, PAST, D, contract, frame, pricing_sources, provider
from tests.conftest import data_dir

CAND_SCHEMA = (
    "provider_id bigint, procedure_code string, occupation string, max_age int, regime string, "
    "priority int, rate decimal(18,6), age_band string"
)


def cands(spark, rows):
    full = [
        (r.get("provider_id", 1), r.get("procedure_code", "2.01.01.001"), r.get("occupation"),
         r.get("max_age"), r.get("regime"), r["priority"], D(r.get("rate")), r.get("age_band", "ADULTO"))
        for r in rows
    ]
    return spark.createDataFrame(full, CAND_SCHEMA)


def empty_map(spark):
    return frame(spark, "occupation_map", [])


def resolved(spark, rows, mapping=None):
    return rates.resolve(cands(spark, rows), mapping if mapping is not None else empty_map(spark))


def test_priority_beats_price(spark):
    out = resolved(spark, [dict(priority=1, rate=90), dict(priority=5, rate=50)]).collect()
    assert [(r.rate, r.min_priority) for r in out] == [(Decimal("90"), 1)]


def test_ties_all_kept_and_single_takes_lowest_rate(spark):
    rows = [dict(priority=1, rate=90, regime="AMBULATORIAL"), dict(priority=1, rate=80, regime="DOMICILIAR")]
    res = resolved(spark, rows)
    assert sorted(r.rate for r in res.collect()) == [Decimal("80"), Decimal("90")]
    assert [r.rate for r in rates.single_rates(res).collect()] == [Decimal("80")]


def test_age_band_separates_keys(spark):
    child = [dict(priority=1, rate=90), dict(priority=4, rate=70, max_age=17, age_band="PED")]
    assert resolved(spark, child).count() == 2
    adult = [dict(priority=1, rate=90), dict(priority=4, rate=70, max_age=18, age_band="ADULTO")]
    assert [r.min_priority for r in resolved(spark, adult).collect()] == [1]


def test_null_rate_does_not_win(spark):
    out = resolved(spark, [dict(priority=1, rate=None), dict(priority=4, rate=51)]).collect()
    assert [(r.rate, r.min_priority) for r in out] == [(Decimal("51"), 4)]


def test_negotiation_type_and_null_keys(spark):
    rows = [dict(priority=3, rate=10, procedure_code=None), dict(priority=5, rate=5, procedure_code=None)]
    out = resolved(spark, rows).collect()
    assert [(r.negotiation_type, r.min_priority) for r in out] == [("PACOTE", 3)]


def test_occupation_normal_form_joins_keys(spark):
    # Made-up occupation codes: a hyphenated variant mapping to the plain code.
    mapping = frame(spark, "occupation_map", [dict(occupation="2251-25", occupation_norm="225125")])
    rows = [dict(priority=4, rate=60, occupation="2251-25"), dict(priority=5, rate=40, occupation="225125")]
    out = resolved(spark, rows, mapping).collect()
    assert [(r.occupation, r.occupation_norm, r.min_priority) for r in out] == [("2251-25", "225125", 4)]


def test_worse_tier_never_changes_winners_and_order_is_irrelevant(spark):
    base = [dict(priority=2, rate=10, provider_id=p, procedure_code=f"2.0{p}.01.001") for p in range(1, 6)]
    worse = [dict(priority=5, rate=1, provider_id=p, procedure_code=f"2.0{p}.01.001") for p in range(1, 6)]
    a = {tuple(r) for r in resolved(spark, base).collect()}
    b = {tuple(r) for r in resolved(spark, base + worse).collect()}
    shuffled = rates.resolve(cands(spark, list(reversed(base + worse))).repartition(3), empty_map(spark))
    assert a == b == {tuple(r) for r in shuffled.collect()}


def _specialty(link, pid, name, **kw):
    row = dict(link_id=link, provider_id=pid, specialty_id=link, specialty=name, valid_from=PAST, valid_to=None)
    row.update(kw)
    return row


def test_consultation_fallback_to_active_specialties(spark):
    specs = [_specialty(1, 1, "CARDIOLOGIA"), _specialty(2, 1, "PEDIATRIA"), _specialty(3, 1, "hospital "),
             _specialty(4, 1, None)]
    rows = [contract(1, 4, procedure_id=12, occupation=None), contract(2, 4, procedure_id=12, occupation="  ")]
    src = pricing_sources(spark, rows, specialties=specs)
    out = tiers.item_rates(src, AS_OF).collect()
    assert sorted(r.occupation for r in out) == ["CARDIOLOGIA", "CARDIOLOGIA", "PEDIATRIA", "PEDIATRIA"]
    on_leave = pricing_sources(
        spark, rows, specialties=specs,
        holds=[dict(hold_id=1, provider_id=1, hold_kind="LEAVE", valid_from=PAST, valid_to=None)],
    )
    assert tiers.item_rates(on_leave, AS_OF).count() == 0


def test_consultation_keeps_its_occupation(spark):
    rows = [contract(1, 4, procedure_id=12, occupation="225125"), contract(2, 4, procedure_id=10, occupation="225125")]
    out = tiers.item_rates(pricing_sources(spark, rows), AS_OF).collect()
    assert sorted((r.procedure_code, r.occupation) for r in out) == [
        ("1.01.01.012", "225125"), ("2.01.01.001", None)]


def test_declared_schema_round_trip(spark):
    assert frame(spark, "rate_contracts", []).schema == SCHEMAS["rate_contracts"]
    assert frame(spark, "providers", [provider(1)]).select(F.col("provider_id")).count() == 1


def test_rates_are_resolved_where_contracts_fan_out(spark):
    # Only planned here. With fewer contracts than procedures Spark would broadcast the contracts instead.
    src = read_sources(spark, f"{data_dir()}/sf0.1")
    found = reports.ambiguous_rate_keys(rates.resolved_rates(src, AS_OF))
    above, *below = found._jdf.queryExecution().executedPlan().toString().split("Union")
    assert below and "Window" in above and "Exchange" not in above
