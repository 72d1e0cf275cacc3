"""The whole model as CSV files: text that needs quotes, declared types, orphans and faulty files."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from ratebook.plans import model as md
from ratebook.sources.csv_model import MODEL_SCHEMAS, read_model_csv, write_model_csv
from tests.builders import AS_OF, contract, pricing_sources, procedure, provider

# Made-up names with everything that could break a line of a CSV file.
TEXTS = [
    'Clínica "São João", Ltda.', "line\nbreak", "line\r\nbreak", "bare\rreturn", " outer blanks ", '"', '""', ",", "\\", '\\"', "a\\,b",
    "\ttab\t", "#x", "'", "\n", " ", "NULL", "null", "日本, 語",
]


def test_any_text_comes_back(spark, scratch):
    rows = [(k, None, t, "SP", t, None, t) for k, t in enumerate(TEXTS)] + [(None, "", None, None, "", None, "x")]
    df = spark.createDataFrame(rows, MODEL_SCHEMAS["dim_providers"])
    write_model_csv(df, f"{scratch}/t", quoted=True)
    found = read_model_csv(spark, f"{scratch}/t", "dim_providers", quoted=True)
    assert found.schema == df.schema
    expected = {tuple(v or None if isinstance(v, str) else v for v in r) for r in rows}
    assert {tuple(r) for r in found.collect()} == expected


def test_files_hold_the_model_and_orphans_are_counted(spark, scratch):
    procs = [procedure(10, "2.01.01.001"), procedure(11, 'x,"\r\ny')]
    package = dict(generated_procedure_id=99, fee_qty=None, cost_qty=None, fee_table_id=1, cost_table_id=2)
    rows = [contract(1, 1), contract(2, 3), contract(3, 4, procedure_id=11), contract(4, 3, package_items=[package])]
    src = pricing_sources(spark, rows, procedures=procs, providers=[provider(1, provider_name='A, "B"\nC'), provider(2)])
    root = md.write_model_files(src, AS_OF, scratch)
    rows = {r.table_name: (r.rows, r.orphan_rows) for r in md.check_model_files(spark, root).collect()}
    assert rows == {
        "resolved_rates": (2, 0), "billing_summary": (0, 0), "dim_providers": (2, 0), "dim_procedures": (2, 0),
        "active_specialties": (0, 0), "occupation_map": (0, 0),
    }
    head = next(p for p in Path(f"{root}/dim_providers").glob("part-*") if p.stat().st_size).read_bytes()
    assert head.startswith(b"provider_id,tax_id,provider_name,state,city,legal_type,category\r\n")


def test_rows_without_a_dimension_are_orphans(spark, scratch):
    root = f"{scratch}/m"
    rates = [(1, "A"), (1, "A"), (2, "A"), (1, "B"), (None, "A"), (3, None)]
    schemas = MODEL_SCHEMAS
    tables = {
        "resolved_rates": [(p, c, *[None] * 7) for p, c in rates],
        "dim_providers": [(1, *[None] * 6), (3, *[None] * 6)],
        "dim_procedures": [(1, "A", "a"), (2, None, "b")],
        "active_specialties": [(1, "X"), (9, "Y")],
    }
    for name in md.CSV_TABLES:
        write_model_csv(spark.createDataFrame(tables.get(name, []), schemas[name]), f"{root}/{name}", quoted=True)
    found = {r.table_name: (r.rows, r.orphan_rows) for r in md.check_model_files(spark, root).collect()}
    assert found == {
        "resolved_rates": (6, 4), "billing_summary": (0, 0), "dim_providers": (2, 0), "dim_procedures": (2, 1),
        "active_specialties": (2, 1), "occupation_map": (0, 0),
    }


@pytest.mark.parametrize("content", [
    "provider_id,specialty\r\n1,A,too many\r\n", "provider_id,specialty\r\nx,A\r\n", "provider_id\r\n1\r\n", "provider_id,name\r\n1,A\r\n",
])
def test_faulty_files_fail(spark, scratch, content):
    Path(f"{scratch}/t.csv").write_text(content, newline="")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_model_csv(spark, f"{scratch}/t.csv", "active_specialties", quoted=True).collect()


def test_loaded_rows_are_counted_per_provider(spark, scratch):
    for name in md.CSV_TABLES:
        write_model_csv(spark.createDataFrame([], MODEL_SCHEMAS[name]), f"{scratch}/m/{name}", quoted=True)
    plan = md.check_model_files(spark, f"{scratch}/m")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(provider_id" in plan
    assert not re.search(r"hashpartitioning\(provider_id#\d+L, procedure_code", plan)
