"""Test helpers for collecting and comparing query results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from creaseline.catalog import Query, get_duckdb_sql, with_cleaned_feed_ctes
from creaseline.session import changed_settings
from tests.made_up import FEED_SCHEMAS

Rows = DataFrame | pa.Table | Iterable[tuple]


def rows_of(result: Rows) -> list[tuple]:
    """Collect rows as tuples of normalized Python values, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(map(_normalize_value, row)) for row in result]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = Counter(rows_of(actual))
    expected_counts = Counter(rows_of(expected))
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (unexpected, missing) == ([], [])


def assert_matches_reference_sql(
    result: DataFrame, query: Query, data_dir: str, name: str | None = None
):
    """Assert that the result's columns and rows match the query's reference SQL run in DuckDB."""
    expected = _run_duckdb(data_dir, get_duckdb_sql(query, name))
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by Parquet scans when ``df`` runs with adaptive execution disabled."""
    with changed_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        (df := df.select("*")).collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
    )


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite files with zeros so that any attempt to load them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query against the raw or cleaned feeds and return its rows."""
    return rows_of(_run_duckdb(data_dir, with_cleaned_feed_ctes(statement)))


def _run_duckdb(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in FEED_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()


def _normalize_value(value):
    """Round to 11 significant digits, as summation order varies by engine, and drop time zones."""
    if isinstance(value, float | Decimal):
        return float(f"{value:.11g}")
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value
