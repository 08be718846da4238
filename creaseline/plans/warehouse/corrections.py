"""A persisted deliveries table that applies corrections as upserts."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.functions.columns import aliased_columns
from creaseline.operators.joins import semi_join
from creaseline.operators.ranking import first_n_per_key
from creaseline.plans.staging import (
    HAS_POSITION,
    POSITION_COLUMNS,
    repartition_by_match,
)
from creaseline.session import run_concurrently
from creaseline.sources.keyed_tables import UpsertTable
from creaseline.sources.tables import StoredTable

ENTRIES_SCHEMA = """
    match_id BIGINT, inning BIGINT, over_num BIGINT, ball_num BIGINT, entry_no BIGINT,
    batter STRING, bowler STRING, batsman_runs BIGINT, total_runs BIGINT
"""
CURRENT_BALLS_SCHEMA = f"{ENTRIES_SCHEMA}, versions BIGINT, run_change BIGINT"


class CorrectedBalls:
    """The latest entry for each ball position, backed by an append-only log of all entries.

    A merge recomputes the affected matches from the log and writes only those matches.
    This makes it idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._log = StoredTable(spark, f"{root}/ball_entries", ENTRIES_SCHEMA)
        self._current = UpsertTable(
            spark, f"{root}/current_balls", CURRENT_BALLS_SCHEMA, ["match_id"]
        )

    def read(self) -> DataFrame:
        """Return each position's latest entry with its ``versions`` count and ``run_change``."""
        return self._current.read()

    def merge(self, raw_deliveries: DataFrame) -> None:
        """Upsert entries by ball position, keeping the highest ``entry_no``."""
        entries = raw_deliveries.filter(HAS_POSITION).select(self._log.schema.names)
        entries = entries.fillna(0, ["batsman_runs", "total_runs"])
        history = entries.union(semi_join(self._log.read(), entries, ["match_id"]))
        run_concurrently(
            entries.sparkSession,
            lambda: self._log.append(entries),
            lambda: self._current.update(_compute_current_balls(history)),
        )


def _compute_current_balls(entries: DataFrame) -> DataFrame:
    """Deduplicate entries, then aggregate by ball position. Both steps share a single sort."""
    versions = first_n_per_key(
        repartition_by_match(entries), [*POSITION_COLUMNS, "entry_no"], ["entry_no"]
    )
    positions = versions.groupBy(*POSITION_COLUMNS).agg(
        *aliased_columns(
            newest="max_by(struct(entry_no, batter, bowler, batsman_runs, total_runs), entry_no)",
            versions="count(*)",
            first_runs="min_by(total_runs, entry_no)",
        )
    )
    return positions.selectExpr(
        *POSITION_COLUMNS,
        "newest.*",
        "versions",
        "newest.total_runs - first_runs AS run_change",
    )
