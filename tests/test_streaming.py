"""Streaming jobs end where the batch jobs are, and restarts change nothing."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from ratebook.config import DEFAULT_AS_OF
from ratebook.plans import billing, reports
from ratebook.plans.rates import resolved_rates
from ratebook.sources.tables import Sources, read_sources
from ratebook.streaming import claims, contracts
from tests.conftest import data_dir


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_paid_totals_stream_matches_batch_and_restart(spark, scratch):
    src = read_sources(spark, f"{data_dir()}/odd")
    streamed = bag(claims.stream_paid_claim_lines(src, DEFAULT_AS_OF, scratch))
    lines = billing.paid_lines(src, DEFAULT_AS_OF, windowed=False)
    batch = lines.groupBy("provider_id", "year", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("paid_qty").cast("decimal(28,2)").alias("paid_qty"),
        F.sum("paid_amount").cast("decimal(28,2)").alias("paid_amount"),
    )
    assert streamed == bag(batch)
    assert bag(claims.stream_paid_claim_lines(src, DEFAULT_AS_OF, scratch)) == streamed


def test_monthly_volume_stream(spark, scratch):
    src = read_sources(spark, f"{data_dir()}/odd")
    streamed = claims.stream_monthly_volume(src, DEFAULT_AS_OF, scratch).collect()
    batch = reports.monthly_volume(spark, billing.billing_summary(src, DEFAULT_AS_OF), DEFAULT_AS_OF).collect()
    assert streamed == batch and len(streamed) == 12


def test_contract_stream_matches_resolved_rates(spark, scratch):
    src = read_sources(spark, f"{data_dir()}/sf0.001")
    streamed = bag(contracts.stream_contract_rates(src, DEFAULT_AS_OF, scratch))
    assert streamed == bag(resolved_rates(src, DEFAULT_AS_OF))
    assert bag(contracts.stream_contract_rates(src, DEFAULT_AS_OF, scratch)) == streamed


def test_totals_follow_a_later_report_date(spark, scratch):
    src = read_sources(spark, f"{data_dir()}/odd")
    for as_of in (datetime(2024, 10, 15), datetime(2024, 11, 15)):
        streamed = claims.stream_monthly_volume(src, as_of, scratch).collect()
        assert streamed == reports.monthly_volume(spark, billing.billing_summary(src, as_of), as_of).collect()


def test_contract_rates_follow_a_later_report_date(spark, scratch):
    src = read_sources(spark, f"{data_dir()}/sf0.001")
    for as_of in (datetime(2024, 3, 15), DEFAULT_AS_OF):
        assert bag(contracts.stream_contract_rates(src, as_of, scratch)) == bag(resolved_rates(src, as_of))


def test_old_lines_delivered_again_after_a_restart(spark, scratch):
    """The second delivery holds all old lines and late ones of earlier months."""
    odd = read_sources(spark, f"{data_dir()}/odd")
    lines = odd.claim_lines
    early = lines.filter("line_id % 3 > 0")
    early.write.parquet(f"{scratch}/claim_lines.parquet")
    tables = {name: odd.table(name) for name in odd.names if name != "claim_lines"}
    seen = []
    for rest in (None, lines):
        if rest is not None:
            rest.write.mode("append").parquet(f"{scratch}/claim_lines.parquet")
        src = Sources(spark, scratch, tables)
        streamed = claims.stream_monthly_volume(src, DEFAULT_AS_OF, f"{scratch}/model").collect()
        billed = billing.billing_summary(src, DEFAULT_AS_OF)
        assert streamed == reports.monthly_volume(spark, billed, DEFAULT_AS_OF).collect()
        seen.append(streamed)
    assert seen[0] != seen[1]
