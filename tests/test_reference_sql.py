"""Every job that has DuckDB reference SQL returns the same rows as that SQL.

The smallest scale and the odd-rows copy (NULLs, repeated rows and keys)
are checked; rows compare as multisets, decimals by value.
"""

from __future__ import annotations

import os

import duckdb
import pytest
from helpers import bag

from saleflake import jobs
from saleflake.plans.reference_sql import QUERIES

SOURCES = ("sale_messages", "prior_customers", "prior_products", "script_log")
SCALES = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=SCALES)
def source(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    con = duckdb.connect()
    for table in SOURCES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, source, name):
    folder, con = source
    expected = bag(con.execute(QUERIES[name]).fetchall())
    actual = bag(getattr(jobs, name)(spark, folder).collect())
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (name, list(missing.elements())[:3], list(extra.elements())[:3])
