"""Each job against its DuckDB reference statement, on a small extract and on
the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from ratebook import catalog
from ratebook.plans import sql as reference_sql
from tests.compare import compare, register_tables
from tests.conftest import data_dir

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    location = f"{data_dir()}/{request.param}"
    con = duckdb.connect()
    register_tables(con, location)
    yield location, con
    con.close()


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_statement(spark, folder, name):
    location, con = folder
    ok, msg = compare(getattr(catalog, name)(spark, location), con, reference_sql.statement(name))
    assert ok, f"{name} at {location}: {msg}"
