"""Event-time metrics for the pace of play, over all entries with a match ID and a timestamp."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, expr, lag, window

from creaseline.functions.columns import aliased_columns, sum_columns
from creaseline.sources.keyed_tables import AggregateTable
from creaseline.streaming.job import StreamJob

WINDOWS_SCHEMA = """
    match_id BIGINT, window_start TIMESTAMP, window_end TIMESTAMP,
    balls BIGINT, runs BIGINT, wickets BIGINT, boundaries BIGINT
"""
SLOTS_SCHEMA = """
    match_id BIGINT, window_start TIMESTAMP, first_ball_at TIMESTAMP, last_ball_at TIMESTAMP,
    balls BIGINT, runs BIGINT
"""
SCORING_AGGREGATES = {"balls": "count(*)", "runs": "coalesce(sum(total_runs), 0)"}
SLOT_BOUND_AGGREGATES = {"first_ball_at": "min", "last_ball_at": "max"}
WINDOW_KEY = ("match_id", "window_start")


class ScoringWindows(StreamJob):
    """Aggregates scoring per match over 30-minute windows that slide every 15 minutes.

    Each batch appends partial aggregates without looking up existing state; they are summed on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._windows = AggregateTable(
            spark, f"{folder}/windows", WINDOWS_SCHEMA, [*WINDOW_KEY, "window_end"]
        )

    def publish(self, batch_df: DataFrame, label: str) -> None:
        window_totals_df = _aggregate_windows(
            batch_df,
            length="30 minutes",
            slide="15 minutes",
            wickets="count_if(is_wicket != 0 OR player_dismissed != '')",
            boundaries="count_if(batsman_runs IN (4, 6))",
        )
        self._windows.update(window_totals_df, label)

    def result(self) -> DataFrame:
        return self._windows.read()


class PlaySessions(StreamJob):
    """Sessionizes each match, ending a session after more than ``gap_minutes`` without a delivery.

    Spark's session windows either drop late rows or re-emit all results in every batch. This job
    instead aggregates into gap-length tumbling windows (slots), which cannot contain a session break,
    and merges them on read. Late data that bridges two sessions therefore needs no retraction.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 10):
        super().__init__(spark, folder)
        self._gap = f"{gap_minutes:d} minutes"
        self._slots = AggregateTable(
            spark,
            f"{folder}/slots",
            SLOTS_SCHEMA,
            WINDOW_KEY,
            combine=SLOT_BOUND_AGGREGATES,
        )

    def publish(self, batch_df: DataFrame, label: str) -> None:
        bound_aggs = {
            name: f"{aggregate}(bowled_at)"
            for name, aggregate in SLOT_BOUND_AGGREGATES.items()
        }
        self._slots.update(
            _aggregate_windows(batch_df, self._gap, self._gap, **bound_aggs), label
        )

    def result(self) -> DataFrame:
        # Merge slots within each day, then merge only the sessions near midnight across days.
        # This avoids skew: no single task gets every slot of a match ID that is in use for years.
        daily_sessions_df = self._joined(
            self._slots.read(), within="DATE(first_ball_at)"
        )
        # A day's last slot can extend one gap past midnight, and the next delivery one gap further.
        margin = f"2 * INTERVAL {self._gap}"
        is_within_day = (
            f"DATE(first_ball_at - {margin}) = DATE(last_ball_at + {margin})"
        )
        return self._joined(
            daily_sessions_df,
            within=f"CASE WHEN {is_within_day} THEN first_ball_at END",
        )

    def _joined(self, intervals_df: DataFrame, within: str) -> DataFrame:
        """Merge intervals at most one session gap apart, partitioned by match and ``within``."""
        window_spec = Window.partitionBy("match_id", "part").orderBy("first_ball_at")
        session_expires_at = lag(expr(f"last_ball_at + INTERVAL {self._gap}")).over(
            window_spec
        )
        return (
            intervals_df.withColumn("part", expr(within))
            .withColumn("resumed", col("first_ball_at") > session_expires_at)
            .withColumn("session", count_if("resumed").over(window_spec))
            .groupBy("match_id", "part", "session")
            .agg(
                *aliased_columns(
                    first_ball_at="min(first_ball_at)", last_ball_at="max(last_ball_at)"
                ),
                *sum_columns(*SCORING_AGGREGATES),
            )
            .drop("part", "session")
        )


def _aggregate_windows(
    deliveries_df: DataFrame, length: str, slide: str, **extra_aggs: str
) -> DataFrame:
    return (
        deliveries_df.filter("match_id IS NOT NULL AND bowled_at IS NOT NULL")
        .groupBy("match_id", window("bowled_at", length, slide))
        .agg(*aliased_columns(**SCORING_AGGREGATES, **extra_aggs))
        .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
    )
