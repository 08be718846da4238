"""Tests for stored tables, scratch space and the relational database."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from creaseline import session
from creaseline.sources.keyed_tables import AggregateTable, UpsertTable
from creaseline.sources.tables import StoredTable
from tests.compare import assert_same_rows

SCHEMA = "name STRING, runs BIGINT"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA)


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("name", "string"), ("runs", "bigint")]
    assert table.read().isEmpty()


def test_failed_write_leaves_table_unchanged(table, frame):
    table.append(frame(("Ash", 1)))
    failing_df = frame(("Bo", 2), ("Cy", 3)).filter("assert_true(runs < 3) IS NULL")
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert_same_rows(table.read(), [("Ash", 1)])


def test_files_without_commit_marker_are_ignored(table, frame):
    frame(("Ash", 1)).write.parquet(table.folder_of(1))
    assert table.unread_folders() == []
    table.append(frame(("Bo", 2)))
    assert_same_rows(table.read(), [("Bo", 2)])
    assert table.unread_folders() == [table.folder_of(1)]


def test_labelled_append_is_idempotent_after_compaction(table, frame):
    table.append(frame(("Ash", 1)), "first-batch")
    table.append(frame(("Ash", 1)), "second-batch")
    table.compact()
    table.append(frame(("Ash", 1)), "first-batch")
    assert_same_rows(table.read(), [("Ash", 1)] * 2)
    assert len(table.commits()) == 1


def test_self_overwrite_preserves_reader_snapshot(table, frame):
    table.append(frame(("Ash", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("name", "runs + 1 AS runs"))
    assert_same_rows(table.read(), [("Ash", 2)])
    assert_same_rows(snapshot_df, [("Ash", 1)])


@pytest.mark.parametrize("compact_after", [2, 32])
@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (UpsertTable, [("Ash", 32), ("Bo", 4), (None, 16)]),
        (AggregateTable, [("Ash", 43), ("Bo", 4), (None, 16)]),
    ],
)
def test_keyed_tables_merge_batches_by_key(
    spark, tmp_path, frame, kind, expected, compact_after
):
    table = kind(spark, str(tmp_path), SCHEMA, ["name"], compact_after)
    table.update(frame(("Ash", 1), ("Ash", 2), ("Bo", 4), (None, 0)), "a")
    table.update(frame(("Ash", 8), (None, 16)), "b")
    table.update(frame(("Ash", 32)), "c")
    assert_same_rows(table.update(frame(("Ash", 32)), "c"), [("Ash", 32)])
    assert_same_rows(table.read(), expected)


def test_partitioned_table_supports_key_lookup_after_compaction(spark, tmp_path, frame):
    table = AggregateTable(
        spark, str(tmp_path), SCHEMA, ["name"], partition="length(name)"
    )
    for _ in range(2):
        table.update(frame(("Ash", 1), ("Bo", 2), (None, 4)))
    table.compact()
    assert_same_rows(table.rows_of(frame(("Bo", 0), (None, 0))), [("Bo", 4), (None, 8)])


def test_auto_compaction_avoids_rewriting_large_old_commit(spark, tmp_path, frame):
    table = AggregateTable(spark, str(tmp_path), SCHEMA, ["name"], 3)
    batch_df = frame(("Ash", 1))
    oldest_commits = set()
    batch_df = session.materialize_parquet(batch_df.coalesce(1))
    for _ in range(16):
        table.update(batch_df)
        oldest_commits.add(table.commits()[0])
        assert len(table.commits()) <= 3
    assert len(oldest_commits) <= 6
    assert_same_rows(table.read(), [("Ash", 16)])


def test_scratch_scope_removes_only_its_own_folders(spark):
    def create_folder() -> Path:
        return Path(urlparse(session.create_scratch_folder(spark, "test")).path)

    unscoped_folder = create_folder()
    with session.scratch_scope(spark):
        scoped_folders = session.run_concurrently(spark, create_folder, create_folder)
        assert all(folder.is_dir() for folder in scoped_folders)
    assert not any(folder.exists() for folder in scoped_folders)
    assert unscoped_folder.is_dir() and unscoped_folder.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
