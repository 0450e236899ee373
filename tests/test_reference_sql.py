"""Each analysis with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest
from compare import diff, duck_connection, duck_rows, spark_rows

from vidlytics import jobs
from vidlytics.reference_sql import ORACLE_SQL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(tables):
    return duck_connection(tables)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, tables, con, name):
    got = spark_rows(getattr(jobs, name)(spark, tables))
    assert diff(got, duck_rows(con, ORACLE_SQL[name])) == []
