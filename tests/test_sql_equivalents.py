"""Every query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import inspect

import duckdb
import pytest

from pointshoal.sources.tables import SCHEMAS
from tests.support import all_queries, assert_rows

SQL_BY_QUERY = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in all_queries().items()
}


@pytest.mark.parametrize("name", [name for name in SQL_BY_QUERY if SQL_BY_QUERY[name]])
def test_query_matches_sql(spark, data_dir, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'")
        result = all_queries()[name](spark, data_dir)
        expected = conn.sql(SQL_BY_QUERY[name])
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
