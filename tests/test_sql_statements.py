"""Test that every job with a reference SQL query matches DuckDB's result for that query."""

import duckdb
import pytest

from tests.tables import assert_same_rows
from twinsight.plans.registry import JOBS, result_sql
from twinsight.sources.tables import SCHEMAS


@pytest.mark.parametrize("name", sorted(result_sql()))
def test_job_matches_reference_sql(spark, data, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data.dir}/{table}.parquet").create_view(table)
        expected = conn.sql(result_sql()[name]).to_arrow_table()
    result_df = JOBS[name](spark, data.dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected.to_pylist())
