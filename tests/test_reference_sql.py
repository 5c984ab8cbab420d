"""Every job with reference SQL returns what the SQL states, in DuckDB,
over the smallest tables and over the copy with odd rows (NULLs, repeated
rows and repeated keys)."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck, duck_rows, spark_rows
from jobs import job
from orderlens.plans.reference_sql import names, reference_sql

# Orders and sizes may differ only where the SQL says so; both sides are
# sorted before comparing. preview_orders is ordered by a unique key.
JOBS = names()


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, tiny, name):
    expected = duck_rows(duck(tiny), reference_sql(name))
    actual = spark_rows(job(name)(spark, tiny))
    assert_same(actual, expected)
