"""Model loads: versioned publish, month merges, history tables, CSV and landing."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from ratebook.config import DEFAULT_AS_OF
from ratebook.operators.materialize import materialize
from ratebook.plans import billing, measures, model
from ratebook.plans.rates import rate_snapshots, resolved_rates
from ratebook.sources import ingest
from ratebook.sources.tables import read_sources
from tests.builders import D, birth, contract, pricing_sources, procedure, provider, sources
from tests.conftest import data_dir


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def small():
    return f"{data_dir()}/sf0.001"


def test_resolved_load_is_versioned_and_repeatable(spark, scratch):
    src = read_sources(spark, small())
    first = bag(model.load_resolved_rates(src, DEFAULT_AS_OF, scratch))
    second = bag(model.load_resolved_rates(src, DEFAULT_AS_OF, scratch))
    assert first == second == bag(resolved_rates(src, DEFAULT_AS_OF))
    log = model.read_log(spark, scratch).filter(F.col("job") == "resolved_rates").collect()
    assert len({r.path for r in log}) == 2


def test_merge_equals_full_load_and_is_idempotent(spark, scratch):
    src = read_sources(spark, small())
    earlier = datetime(2024, 8, 15, 12)
    held = model.load_billing_summary(src, earlier, scratch)
    before = bag(held)
    merged = bag(model.merge_billing_months(src, DEFAULT_AS_OF, scratch))
    assert merged == bag(billing.billing_with_norm(src, DEFAULT_AS_OF))
    assert bag(held) == before  # a reader of the earlier load keeps its rows
    logs = model.read_log(spark, scratch).count()
    again = bag(model.merge_billing_months(src, DEFAULT_AS_OF, scratch))
    assert again == merged
    assert model.read_log(spark, scratch).count() == logs


def test_merge_computes_touched_months_only(spark, scratch, monkeypatch):
    """A late line, a claim paid later and a payee on leave, all made up for the test."""
    def line(k, claim, month, amount=10):
        return dict(line_id=k, claim_id=claim, procedure_id=10, grade_type="Honorários",
                    service_at=datetime(2024, month, 5), paid_qty=D(1), paid_amount=D(amount))

    def claim(k, payee, status=4):
        return dict(claim_id=k, batch_id=1, regime_code=1, regime_label="Ambulatorial", beneficiary_id=1,
                    payee_provider_id=payee, status=status, received_at=datetime(2024, 6, 1))

    tables = dict(
        procedures=[procedure(10, "2.01.01.001")], beneficiaries=[dict(beneficiary_id=1, birth_date=birth(1980, 1, 1))],
        providers=[provider(1), provider(2)],
        claims=[claim(1, 1), claim(2, 2), claim(3, 1, status=1)],
        claim_lines=[line(1, 1, 1), line(2, 2, 2), line(3, 1, 3), line(4, 3, 4), line(5, 1, 4)],
    )
    as_of, computed = datetime(2024, 6, 15), []
    whole = billing.billing_of_months
    monkeypatch.setattr(billing, "billing_of_months", lambda s, t, months: computed.append(months) or whole(s, t, months))

    def merged(at=as_of, **changes):
        tables.update(changes)
        src = sources(spark, **tables)
        found = bag(model.merge_billing_months(src, at, scratch))
        assert found == bag(billing.billing_with_norm(src, at))
        return found

    assert sum(merged().values()) == 4
    merged(claim_lines=[*tables["claim_lines"], line(6, 2, 2, 7)])
    merged(claims=[claim(1, 1), claim(2, 2), claim(3, 1)])
    hold = dict(hold_id=1, provider_id=2, hold_kind="LEAVE", valid_from=datetime(2024, 1, 1))
    assert sum(merged(provider_holds=[hold]).values()) == 3
    merged(datetime(2025, 2, 15))  # January 2024 leaves the window
    merged(claim_lines=[line(3, 1, 3)])
    assert computed == [[202401, 202402, 202403, 202404], [202402], [202404]]


def test_refresh_model_counts(spark, scratch):
    src = read_sources(spark, small())
    counts = {r.table_name: r.rows for r in model.refresh_model(src, DEFAULT_AS_OF, scratch).collect()}
    assert counts["resolved_rates"] == resolved_rates(src, DEFAULT_AS_OF).count()
    assert counts["billing"] == billing.billing_summary(src, DEFAULT_AS_OF).count()
    assert counts["dim_calendar"] == 731
    assert counts["dim_providers"] == counts["dim_production"] == src.providers.count()
    label = model.last_refresh(spark, scratch).collect()[0].last_refresh
    assert label.startswith("Atualizado em ") and " às " in label


def test_csv_round_trip(spark, scratch):
    src = read_sources(spark, small())
    back = model.model_csv_roundtrip(src, DEFAULT_AS_OF, scratch)
    blank_to_null = resolved_rates(src, DEFAULT_AS_OF)
    for c in ("occupation", "occupation_norm", "regime"):
        blank_to_null = blank_to_null.withColumn(c, F.when(F.col(c) != "", F.col(c)))
    assert bag(back) == bag(blank_to_null)
    part = next(p for p in __import__("os").listdir(
        model.latest_csv_path(scratch)) if p.endswith(".csv"))
    raw = open(f"{model.latest_csv_path(scratch)}/{part}", "rb").read()
    assert raw.startswith(b"provider_id,procedure_code,") and b"\r\n" in raw


def test_history_rerun_replaces_only_its_month(spark, scratch):
    src = read_sources(spark, small())
    hist = model.backfill_billing_history(src, "2024-02", "2024-03", scratch)
    before = bag(hist)
    again = model.backfill_billing_history(src, "2024-03", "2024-03", scratch)
    assert bag(again) == Counter({k: v for k, v in before.items() if k[0].month == 3})
    both = model.backfill_billing_history(src, "2024-02", "2024-03", scratch)
    assert bag(both) == before


def test_ingest_rejects_other_types_and_missing_columns(spark, scratch):
    table = spark.read.parquet(f"{small()}/procedures.parquet")
    narrow = table.withColumn("procedure_id", F.col("procedure_id").cast("int"))
    for k, wrong in enumerate((narrow, table.drop("procedure_code"))):
        wrong.write.parquet(f"{scratch}/{k}/procedures.parquet")
        with pytest.raises(TypeError, match="procedures: procedure_"):
            ingest.ingest_table(spark, f"{scratch}/{k}", "procedures", scratch)


def test_ingest_counts(spark, scratch):
    location = f"{data_dir()}/odd"
    got = {r.table_name: (r.rows_read, r.repeated_rows, r.null_key_rows)
           for r in ingest.ingest_sources(spark, location, scratch).collect()}
    con = duckdb.connect()
    for name, (rows, repeated, null_keys) in got.items():
        path = f"{location}/{name}.parquet"
        n = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
        d = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM '{path}')").fetchone()[0]
        assert (rows, repeated) == (n, n - d), name
    clean = spark.read.parquet(f"{scratch}/clean/claim_lines")
    assert clean.count() == clean.distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshots_equal_a_run_for_each_date(spark, folder):
    src = read_sources(spark, f"{data_dir()}/{folder}")
    dates = datetime(2023, 12, 1), datetime(2024, 6, 1), datetime(2024, 7, 1)
    for together, alone in ((rate_snapshots, resolved_rates), (billing.billing_snapshots, billing.billing_summary)):
        all_dates = together(src, dates)
        columns = alone(src, dates[0]).columns
        found = bag(all_dates.select("snapshot", *columns))
        expected = Counter()
        for t in dates:
            expected.update((t.date(), *r) for r in alone(src, t).collect())
        assert found == expected and len({k[0] for k in expected}) == len(dates)


def test_snapshots_copy_sums_instead_of_summing_copies(spark):
    dates = datetime(2024, 6, 1), datetime(2024, 7, 1)
    found = billing.billing_snapshots(read_sources(spark, small()), dates)
    above, *below = found._jdf.queryExecution().executedPlan().toString().split("Generate")
    assert below and "Exchange" not in above


def test_history_stores_each_rate_once(spark, scratch, monkeypatch):
    stored = []

    def keep(df):
        stored.append(materialize(df))
        return stored[-1]

    monkeypatch.setattr(model, "materialize", keep)
    src = pricing_sources(spark, [contract(1, 1), contract(2, 5)])
    history = model.rate_snapshot_history(src, "2024-01", "2024-04", scratch)
    dates = tuple(datetime(2024, m, 1) for m in range(1, 5))
    assert bag(history) == bag(rate_snapshots(src, dates).select(*history.columns))
    assert [df.count() for df in stored] == [1] and history.count() == 4


def test_snapshots_price_contracts_once(spark):
    src = read_sources(spark, small())
    one, many = (
        rate_snapshots(src, tuple(datetime(2024, m, 1) for m in months))._jdf.queryExecution().optimizedPlan().toString()
        for months in ((1,), range(1, 13))
    )
    assert one.count("package_items") == many.count("package_items") > 0
    assert one.count("Relation") == many.count("Relation")


def test_reports_share_stored_means(spark, scratch, monkeypatch):
    model.refresh_model(read_sources(spark, small()), DEFAULT_AS_OF, scratch)
    stored = []

    def keep(df):
        stored.append(df.columns)
        return materialize(df)

    monkeypatch.setattr(measures, "materialize", keep)
    counts = {r.report: r.rows for r in model.publish_reports(spark, scratch).collect()}
    assert 0 < counts["network_kpis"] < counts["provider_ranking"]
    assert len(stored) == 1 and "provider_id" not in stored[0]
