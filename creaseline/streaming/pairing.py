"""Stream-stream join of balls and matches, where either side may arrive first."""

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date

from creaseline.functions.columns import aliased_columns
from creaseline.operators.joins import null_safe_join, prefilter_by_batch
from creaseline.session import run_concurrently
from creaseline.sources.tables import StoredTable
from creaseline.streaming.job import StreamJob

MATCH_ROWS_SCHEMA = "match_id BIGINT, load_date DATE, row_no BIGINT, venue STRING"
BALLS_SCHEMA = "match_id BIGINT, load_date DATE, entry_no BIGINT, total_runs BIGINT"
PAIRS_SCHEMA = """
    row_no BIGINT, match_id BIGINT, venue STRING, match_arrived DATE,
    entry_no BIGINT, total_runs BIGINT, ball_arrived DATE
"""


class MatchBallJoin(StreamJob):
    """Join each ball to the rows of its match that arrive up to ``wait_days`` before or after it.

    Both streams are logged, and each pair is emitted by the batch containing the later of its two
    rows, so input may arrive in any order. A batch reads only the earlier commits whose load date
    range is within ``wait_days`` of one of its own load dates.
    """

    def __init__(self, spark: SparkSession, folder: str, wait_days: int = 30):
        super().__init__(spark, folder)
        self._wait_days = wait_days
        self._matches = StoredTable(
            spark, f"{folder}/matches", MATCH_ROWS_SCHEMA, sort_by=["load_date"]
        )
        self._balls = StoredTable(
            spark, f"{folder}/balls", BALLS_SCHEMA, sort_by=["load_date"]
        )
        self._pairs = StoredTable(spark, f"{folder}/pairs", PAIRS_SCHEMA)

    def prepare(self, matches: DataFrame, deliveries: DataFrame) -> DataFrame:
        matches = matches.selectExpr(*self._matches.schema.names, "false AS is_ball")
        balls = deliveries.selectExpr(*self._balls.schema.names, "true AS is_ball")
        combined_df = matches.unionByName(balls, allowMissingColumns=True)
        return combined_df.filter("match_id IS NOT NULL AND load_date IS NOT NULL")

    def publish(self, batch_df: DataFrame, label: str) -> None:
        (matches, match_days), (balls, ball_days) = run_concurrently(
            self.spark,
            lambda: _append_to_log(
                self._matches, batch_df.filter("NOT is_ball"), label
            ),
            lambda: _append_to_log(self._balls, batch_df.filter("is_ball"), label),
        )
        candidate_matches = self._within_wait(self._matches, balls, ball_days)
        earlier_balls = self._within_wait(
            self._balls, matches, match_days, other_than=label
        )
        pairs = self._paired(balls, candidate_matches).union(
            self._paired(earlier_balls, matches)
        )
        self._pairs.append(pairs, label)

    def result(self) -> DataFrame:
        """Return the ball count, early-arriving ball count and total runs for each match row."""
        return (
            self._pairs.read()
            .groupBy("row_no", "match_id", "venue")
            .agg(
                *aliased_columns(
                    balls="count(*)",
                    early_balls="count_if(ball_arrived < match_arrived)",
                    total_runs="coalesce(sum(total_runs), 0)",
                )
            )
        )

    def _within_wait(
        self,
        log: StoredTable,
        batch_df: DataFrame,
        load_days: list[int],
        other_than: str = "",
    ) -> DataFrame:
        """Return a superset of the logged rows that can join to a batch loaded on ``load_days``."""
        commit_numbers, wait_days = [], self._wait_days
        for commit in log.commits():
            label, start, end = commit.label.rsplit(".", 2)
            in_range = bisect_left(load_days, int(start) - wait_days) < bisect_left(
                load_days, int(end) + wait_days + 1
            )
            if in_range and label != other_than:
                commit_numbers.append(commit.number)
        log_df = log.read_commits(commit_numbers).drop("commit")
        if not commit_numbers:
            return log_df
        start, end = (
            date_from_unix_date(lit(n))
            for n in (load_days[0] - wait_days, load_days[-1] + wait_days)
        )
        return prefilter_by_batch(
            log_df.filter(col("load_date").between(start, end)), batch_df, "match_id"
        )

    def _paired(self, balls: DataFrame, matches: DataFrame) -> DataFrame:
        balls = balls.withColumnRenamed("load_date", "ball_arrived")
        matches = matches.withColumnRenamed("load_date", "match_arrived")
        pairs = null_safe_join(balls, matches, ["match_id"], "inner")
        return pairs.filter(
            f"abs(date_diff(ball_arrived, match_arrived)) <= {self._wait_days:d}"
        )


def _append_to_log(
    log: StoredTable, df: DataFrame, label: str
) -> tuple[DataFrame, list[int]]:
    """Append rows idempotently, labelled with their date range; return them and their load days."""
    load_days = sorted(
        day for (day,) in df.select(unix_date("load_date")).distinct().collect()
    )
    commit_numbers = (
        [log.append(df, f"{label}.{load_days[0]}.{load_days[-1]}")] if load_days else []
    )
    return log.read_commits(commit_numbers).drop("commit"), load_days
