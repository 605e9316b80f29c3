"""Compare corpus queries against their reference SQL, where defined, using DuckDB."""

import duckdb
import pytest

from siptally.llm import queries
from tests.helpers import assert_rows

SQL_QUERY_NAMES = ["repeated_passages", "near_duplicate_groups", "benchmark_overlap"]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        reference = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        expected_columns = reference.columns
        expected_rows = reference.fetchall()

    result = getattr(queries, name)(spark, sample_dir)
    assert result.columns == expected_columns
    assert_rows(result, expected_rows)
