"""Streaming jobs that ingest the deliveries feed into stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creaseline.functions.columns import sum_columns
from creaseline.operators.ranking import first_n_per_key
from creaseline.plans.warehouse.dimensions import load_players
from creaseline.plans.warehouse.facts import BallBatch
from creaseline.plans.warehouse.star import Warehouse
from creaseline.session import run_concurrently
from creaseline.sources import feeds
from creaseline.sources.tables import StoredTable
from creaseline.streaming.job import StreamJob


class FactIngest(StreamJob):
    """Loads each delivery into the warehouse's fact or reject table exactly once.

    Matches must be loaded first; deliveries for unknown matches are deferred until their match is
    loaded. Entries already stored by a batch load or another stream are skipped, but duplicates
    within this stream are kept.
    """

    def __init__(self, warehouse: Warehouse, folder: str, as_of: date):
        super().__init__(warehouse.spark, folder)
        self._warehouse = warehouse
        self._as_of = as_of

    def publish(self, batch_df: DataFrame, label: str) -> None:
        stream_id = self.query_id()
        _, ball_batch = run_concurrently(
            self.spark,
            lambda: load_players(self._warehouse, batch_df, self._as_of),
            lambda: BallBatch(self._warehouse, batch_df, stream_id=stream_id),
        )
        # Batch IDs start at 0 in every stream, so include the stream ID to keep labels unique.
        ball_batch.store(f"{stream_id}.{label}")

    def result(self) -> DataFrame:
        """Return the loaded and rejected delivery counts and the total runs loaded per match ID."""
        facts = self._warehouse.fact_deliveries
        rejects = self._warehouse.rejected_deliveries
        loaded_df = facts.read().selectExpr(
            "match_id", "1 AS loaded", "0 AS rejected", "total_runs"
        )
        totals_df = (
            loaded_df.union(rejects.read().selectExpr("match_id", "0", "1", "0"))
            .groupBy("match_id")
            .agg(*sum_columns("loaded", "rejected", "total_runs"))
        )
        match_dates_df = self._warehouse.dim_match.read().select(
            "match_id", "match_date"
        )
        return match_dates_df.join(totals_df, "match_id", "right")


class Deduplicate(StreamJob):
    """Deduplicates entries by ``entry_no``, regardless of how often or how late they arrive.

    Spark's streaming deduplication must either keep unbounded state or drop late data, so this job
    uses its output table as state. Duplicates share a ``load_date``, so each batch is compared only
    with stored entries in its own date range.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str = feeds.DELIVERIES_SCHEMA
    ):
        super().__init__(spark, folder)
        self._entries = StoredTable(spark, f"{folder}/entries", schema)

    def publish(self, batch_df: DataFrame, label: str) -> None:
        row_count, min_date, max_date = batch_df.selectExpr(
            "count(*)", "min(load_date)", "max(load_date)"
        ).first()
        if not row_count:
            return
        # Each commit label ends with its max load date, so older commits are pruned without a read.
        recent_commits = [
            commit.number
            for commit in self._entries.commits()
            if date.fromisoformat(commit.label.rpartition(".")[2]) >= min_date
        ]
        existing_df = self._entries.read_commits(recent_commits).filter(
            col("load_date").between(min_date, max_date)
        )
        deduped_df = first_n_per_key(batch_df, ["entry_no"], ["entry_no"])
        # Sort-merge join: the batch is already sorted, and existing rows may be too large to broadcast.
        new_df = deduped_df.join(
            existing_df.select("entry_no").hint("merge"), "entry_no", "anti"
        )
        self._entries.append(new_df, f"{label}.{max_date}")

    def result(self) -> DataFrame:
        return self._entries.read()
