"""Every query with reference SQL returns the same bag of rows and columns as DuckDB."""

from __future__ import annotations

import pytest
from duckdb_compare import bag_difference, duckdb_connection, duckdb_rows, spark_rows

from langpulse.plans import queries
from langpulse.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb_connection(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, folder, duck, name):
    df = getattr(queries, name)(spark, folder)
    columns, expected = duckdb_rows(duck, SQL[name])
    assert df.columns == columns
    actual = spark_rows(df)
    only_spark, only_duck = bag_difference(actual, expected)
    assert not only_spark and not only_duck, (only_spark, only_duck)


def test_every_sql_file_names_a_query():
    assert all(hasattr(queries, name) for name in SQL)
