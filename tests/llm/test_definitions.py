"""Tests that corpus jobs expressible in SQL match their reference SQL run in DuckDB."""

import duckdb
import pytest

from creaseline.catalog import get_duckdb_sql
from creaseline.llm import queries
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.repeated_passages]
)
def test_job_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(get_duckdb_sql(query)).to_arrow_table()
    result = query(spark, sample_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
