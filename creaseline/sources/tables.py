"""File-based tables with atomic writes.

A failed plain Parquet append leaves partial output visible, and an overwrite deletes the old rows
before the new ones exist. Each write therefore goes to a new directory, ``<table>/commit=<n>``,
and becomes visible only once its marker exists in ``<table>/_commits``. Nothing is deleted: readers
ignore directories that predate the latest overwrite. Concurrent writers are not supported.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from creaseline.sources.folders import Folder

WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {"ignoreNullFields": "false"},
}
# Smaller than the Parquet default, to reduce read amplification on point lookups.
ROW_GROUP_BYTES = 32 * 1024 * 1024
VALUES_PER_ROW_GROUP = 100_000
SMALL_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True, order=True)
class Commit:
    """A completed write. ``label`` is a writer-supplied identifier and may be empty."""

    number: int
    mode: str
    label: str

    @property
    def since(self) -> int:
        """The earliest commit number this commit supersedes, or its own number for an append."""
        if self.mode.startswith("since"):
            return int(self.mode.removeprefix("since"))
        return 0 if self.mode == "replace" else self.number


class StoredTable:
    """A directory-backed table with a fixed schema. Reads as empty until first written.

    Each file is sorted by ``sort_by`` and has Bloom filters on the ``looked_up_by`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        sort_by: Sequence[str] = (),
        looked_up_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partition_by = partition_by
        self._file_format = file_format
        self._sort_by = sort_by
        self._looked_up_by = looked_up_by

    @cached_property
    def schema(self) -> StructType:
        """The table schema. Writes drop extra columns and fill missing ones with null."""
        return (
            StructType.fromDDL(self._schema)
            if isinstance(self._schema, str)
            else self._schema
        )

    def create(self) -> None:
        """Create the table if it does not exist."""
        self._markers.create()

    def commits(self) -> list[Commit]:
        """Return the active commits (those not superseded by a later one), oldest first."""
        active: list[Commit] = []
        for commit in reversed(self._history()):
            if not active or commit.number < active[-1].since:
                active.append(commit)
        return active[::-1]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self.read_commits([commit.number for commit in self.commits()]).drop(
            "commit"
        )

    def read_commits(self, commit_numbers: Collection[int]) -> DataFrame:
        """Read the given commits, with each row's commit number in the ``commit`` column."""
        schema = StructType([*self.schema, StructField("commit", LongType())])
        if not commit_numbers:
            # The filter lets the optimizer detect an empty relation and eliminate joins with it.
            return self.spark.range(0).select().to(schema).filter("false")
        reader = self.spark.read.format(self._file_format).option("basePath", self.path)
        return (
            reader.schema(schema)
            .load([self.folder_of(number) for number in commit_numbers])
            .to(schema)
        )

    def append(self, df: DataFrame, label: str = "") -> int:
        """Append ``df`` and return its commit number.

        The write is skipped if a non-empty ``label`` is already committed, so retries are idempotent.
        """
        existing = (
            [commit for commit in self._history() if commit.label == label]
            if label
            else []
        )
        return existing[0].number if existing else self._write(df, "append", label)

    def replace(self, df: DataFrame, label: str = "") -> int:
        """Overwrite the table with ``df``, which may itself be derived from this table."""
        return self._write(df, "replace", label)

    def compact(self) -> None:
        """Compact multiple commits into a single commit with evenly sized files."""
        commits = self.commits()
        if len(commits) > 1:
            df = self.read()
            partition_cols = [name for name in self._partition_by if name in df.columns]
            self.replace(df.hint("rebalance", *partition_cols), commits[-1].label)

    def is_small(self) -> bool:
        """Return whether the table is small enough that a full scan is cheaper than pruning."""
        folders = (
            Folder(self.spark, self.folder_of(commit.number))
            for commit in self.commits()
        )
        return all(
            size <= SMALL_BYTES for size in accumulate(map(Folder.size, folders))
        )

    def files(self) -> DataFrame:
        """Return each file's partition, ``file_path`` and ``file_size``. Requires a prior write."""
        df = self.read_commits([commit.number for commit in self.commits()])
        files_df = df.select(
            *self._partition_by, "_metadata.file_path", "_metadata.file_size"
        )
        return files_df.distinct()

    def folder_of(self, commit_number: int) -> str:
        """Return the data directory of a commit."""
        return f"{self.path}/commit={commit_number}"

    def unread_folders(self) -> list[str]:
        """Return the directories of superseded and aborted writes, which a retention job may delete."""
        active = {commit.number for commit in self.commits()}
        names = Folder(self.spark, self.path).names()
        commit_numbers = {
            int(name.partition("=")[2]) for name in names if name.startswith("commit=")
        }
        # A directory numbered after the latest commit may belong to an in-progress write.
        return [
            self.folder_of(n)
            for n in sorted(commit_numbers - active)
            if n < max(active, default=0)
        ]

    @cached_property
    def _markers(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_commits")

    def _history(self) -> list[Commit]:
        markers = (name.split("-", 2) for name in self._markers.names())
        return sorted(
            Commit(int(number), mode, label) for number, mode, label in markers
        )

    def _write(self, df: DataFrame, mode: str, label: str) -> int:
        return self._commit(self._save(df), mode, label)

    def _commit(self, commit_number: int, mode: str, label: str) -> int:
        self._markers.mark(f"{commit_number}-{mode}-{label}")
        return commit_number

    def _save(self, df: DataFrame, is_sorted: bool = False) -> int:
        commit_number = (
            max((commit.number for commit in self._history()), default=0) + 1
        )
        # Skip numbers whose directories were left behind by uncommitted writes.
        while Folder(self.spark, self.path).holds(f"commit={commit_number}"):
            commit_number += 1
        df = df.to(self.schema)
        options = dict(WRITE_OPTIONS[self._file_format])
        if self._sort_by and not is_sorted:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        for column in self._looked_up_by:
            options |= {
                f"parquet.bloom.filter.enabled#{column}": "true",
                f"parquet.bloom.filter.expected.ndv#{column}": VALUES_PER_ROW_GROUP,
                "parquet.block.size": ROW_GROUP_BYTES,
            }
        writer = df.write.format(self._file_format).options(**options)
        writer.save(
            self.folder_of(commit_number), partitionBy=list(self._partition_by) or None
        )
        return commit_number
