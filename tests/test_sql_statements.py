"""Check that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

import duckdb
import pytest

from siptally.plans.catalog import QUERIES, get_reference_sql
from siptally.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(query_result, data_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(get_reference_sql(name))
        expected_columns = expected.columns
        expected_rows = expected.fetchall()

    columns, rows = query_result(name, data_dir)
    assert columns == expected_columns
    assert expected_rows
    assert_same_rows(rows, expected_rows)
