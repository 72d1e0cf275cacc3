"""What plans read and move, and results that must not depend on the session."""

from __future__ import annotations

import re
from datetime import datetime

from ratebook import catalog
from ratebook.functions.validity import ts
from ratebook.plans import billing
from ratebook.sources.tables import read_sources
from tests.conftest import data_dir


def test_line_filters_reach_the_scan(spark):
    src = read_sources(spark, f"{data_dir()}/sf0.001")
    length = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    try:
        plan = billing.billing_summary(src, datetime(2024, 11, 15))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", length)
    scan = next(line for line in plan.splitlines() if "claim_lines.parquet" in line)
    assert "GreaterThanOrEqual(service_at" in scan


def test_report_date_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            text = spark.range(1).select(ts(datetime(2024, 11, 15, 12)).cast("string")).first()[0]
            assert text == "2024-11-15 12:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_refresh_label(spark, scratch):
    location = f"{data_dir()}/sf0.001"
    first = catalog.last_refresh(spark, location, target=scratch).collect()
    assert len(first) == 1 and re.fullmatch(r"Atualizado em \d\d/\d\d/\d{4} às \d\d:\d\d", first[0][0])
    assert catalog.last_refresh(spark, location, target=scratch).collect() == first
