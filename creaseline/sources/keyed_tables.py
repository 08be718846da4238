"""Merge-on-read tables, where each batch appends only its changes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from creaseline.functions.columns import aliased_columns
from creaseline.operators.joins import (
    null_safe_join,
    prefilter_by_batch,
    prefiltered_semi_join,
)
from creaseline.sources.tables import Commit, StoredTable

COMPACT_AFTER_COMMITS = 32


class KeyedTable(StoredTable, ABC):
    """A table whose rows are updated by ``keys``. Appended commits are merged on read.

    ``partition`` is an integer SQL expression over the first key, used to partition the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = COMPACT_AFTER_COMMITS,
        partition: str | None = None,
    ):
        layout = (f"{schema}, part BIGINT", ["part"]) if partition else (schema, [])
        super().__init__(spark, path, *layout, sort_by=keys, looked_up_by=keys[:1])
        self._keys = keys
        self._compact_after = compact_after
        self._partition = partition

    def read(self) -> DataFrame:
        return self._fold(self.commits())

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose first key is in ``batch_df``, pruning files that cannot match."""
        return self._fold(self.commits(), batch_df)

    def update(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append a batch, idempotently per ``label``, and return its rows as stored."""
        if len(commits := self.commits()) >= self._compact_after:
            self._merge_latest(commits)
        return self.read_commits([self.append(df, label)]).drop("commit", "part")

    @abstractmethod
    def _folded(self, df: DataFrame, base_commit: int) -> DataFrame:
        """Merge rows from multiple commits according to the table's update semantics."""

    def _fold(
        self, commits: Sequence[Commit], batch_df: DataFrame | None = None
    ) -> DataFrame:
        df = self.read_commits([commit.number for commit in commits])
        if batch_df is not None and commits:
            if self._partition:
                df = prefilter_by_batch(
                    df, batch_df.select(*aliased_columns(part=self._partition)), "part"
                )
            df = prefiltered_semi_join(df, batch_df, self._keys[0])
        return self._folded(df.drop("part"), commits[0].number if commits else 0)

    def _merge_latest(self, commits: list[Commit]) -> None:
        """Compact the latest commits into one, stopping at a commit that spans far more batches.

        This tiered compaction rewrites each row only a logarithmic number of times.
        """
        latest_number = commits[-1].number
        to_merge = [commits.pop(-2), commits.pop()]
        while commits and commits[-1].number - commits[-1].since <= 2 * (
            latest_number - to_merge[0].since
        ):
            to_merge.insert(0, commits.pop())
        self._write(
            self._fold(to_merge), f"since{to_merge[0].since}", to_merge[-1].label
        )

    def _write(self, df: DataFrame, mode: str, label: str) -> int:
        if self._partition:
            df = df.withColumn("part", expr(self._partition)).hint("rebalance", "part")
        return super()._write(df, mode, label)


class LogTable(KeyedTable):
    """An append-only table that retains all rows for each key."""

    def _folded(self, df: DataFrame, base_commit: int) -> DataFrame:
        return df.drop("commit")


class UpsertTable(KeyedTable):
    """A table where each batch replaces all existing rows with the same keys."""

    def _folded(self, df: DataFrame, base_commit: int) -> DataFrame:
        # The base commit holds most rows. It is not shuffled as long as the updates are small.
        if len(self.commits()) > 1:
            updates_df = df.filter(f"commit > {base_commit}")
            updated_keys_df = updates_df.groupBy(*self._keys).agg(
                *aliased_columns(last_update="max(commit)")
            )
            df = null_safe_join(df, updated_keys_df, self._keys).filter(
                "commit >= coalesce(last_update, 0)"
            )
        return df.drop("commit", "last_update")


class AggregateTable(KeyedTable):
    """A table where each batch is aggregated with existing rows that have the same keys.

    Measures are summed unless ``combine`` maps them to another aggregate function, such as ``max``.
    """

    def __init__(self, *args, combine: dict[str, str] | None = None, **options):
        super().__init__(*args, **options)
        self._combine = combine or {}

    def _folded(self, df: DataFrame, base_commit: int) -> DataFrame:
        measures = df.drop("commit", *self._keys).columns
        agg_exprs = {
            name: f"{self._combine.get(name, 'sum')}({name})" for name in measures
        }
        return df.groupBy(*self._keys).agg(*aliased_columns(**agg_exprs))


class RestatableTable(StoredTable):
    """An append-based table that can replace the rows of selected matches in a single commit.

    Superseded rows are filtered out on read until compaction drops them permanently.
    """

    def __init__(self, spark: SparkSession, path: str, *args, **options):
        super().__init__(spark, path, *args, **options)
        self._withdrawals = StoredTable(spark, f"{path}/withdrawn", "match_id BIGINT")

    def restate(self, matches_df: DataFrame, replacement_df: DataFrame) -> None:
        """Logically delete all stored rows for ``matches_df`` and append ``replacement_df``."""
        tombstone_commit = self._withdrawals.append(
            matches_df.select("match_id").distinct()
        )
        self._write(replacement_df, "restate", str(tombstone_commit))

    def read(self) -> DataFrame:
        return self.added_by(self.commits())

    def added_by(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the rows added by ``commits``, excluding any superseded within those commits."""
        df = self.read_commits([commit.number for commit in commits])
        if any(commit.mode == "restate" for commit in commits[1:]):
            tombstones_df = self.withdrawn_by(commits)
            tombstones_df = (
                broadcast(tombstones_df)
                if self._withdrawals.is_small()
                else tombstones_df
            )
            df = null_safe_join(df, tombstones_df, ["match_id"]).filter(
                "commit >= coalesce(restated_in, 0)"
            )
        return df.drop("commit", "restated_in")

    def withdrawn_by(self, commits: Sequence[Commit]) -> DataFrame:
        """Return each ``match_id`` restated by ``commits``, with the latest as ``restated_in``."""
        commit_mapping = {
            int(commit.label): commit.number
            for commit in commits
            if commit.mode == "restate"
        }
        tombstones_df = self._withdrawals.read_commits(commit_mapping)
        tombstones_df = (
            tombstones_df.replace(commit_mapping, subset=["commit"])
            if commit_mapping
            else tombstones_df
        )
        return tombstones_df.groupBy("match_id").agg(
            *aliased_columns(restated_in="max(commit)")
        )
