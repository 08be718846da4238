"""Streaming jobs for the live scoreboard, batting leaderboard and player form.

State is kept in stored tables rather than the state store. Each micro-batch can therefore be
pre-aggregated, which limits skew from hot keys, and then processed by the batch report code.
State tables are partitioned by season or hash bucket, and a batch reads only the partitions it affects.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creaseline.functions.columns import aliased_columns, sum_columns
from creaseline.operators.joins import null_safe_join, prefilter_by_batch
from creaseline.operators.ranking import top_n_with_ties
from creaseline.plans.reports.form import compute_form
from creaseline.plans.reports.players import LEADERBOARD_SIZE
from creaseline.plans.staging import (
    HAS_POSITION,
    stage_complete_deliveries,
    first_match_rows,
    get_latest_entries,
    stage_deliveries,
)
from creaseline.session import materialize_parquet
from creaseline.sources.feeds import conform_to_deliveries_schema
from creaseline.sources.keyed_tables import LogTable, AggregateTable, UpsertTable
from creaseline.sources.tables import StoredTable
from creaseline.streaming.job import StreamJob

NUM_BUCKETS = 32
DATED_MATCHES_SCHEMA = "match_id BIGINT, match_date DATE, season BIGINT"
INNINGS_KEY = ("match_id", "inning")
SCORED_BALLS_SCHEMA = """
    entry_no BIGINT, match_id BIGINT, inning BIGINT, over_num BIGINT, ball_num BIGINT,
    batter STRING, bowler STRING, total_runs BIGINT, is_wicket BOOLEAN, is_legal BOOLEAN
"""
SCOREBOARD_SCHEMA = """
    match_id BIGINT, inning BIGINT, score BIGINT, wickets BIGINT, legal_balls BIGINT,
    last_over BIGINT, last_ball BIGINT, batter STRING, bowler STRING
"""
SEASON_TOTALS_SCHEMA = "player_name STRING, season BIGINT, runs BIGINT, balls BIGINT"
LEADERBOARD_SCHEMA = f"{SEASON_TOTALS_SCHEMA}, season_rank BIGINT"
MATCH_SCORES_SCHEMA = (
    "player_name STRING, match_id BIGINT, match_date DATE, runs BIGINT"
)
FORM_SCHEMA = """
    player_name STRING, matches BIGINT, last_match_date DATE,
    avg_last_5 DOUBLE, career_avg DOUBLE, form_delta DOUBLE
"""


class LiveInnings(StreamJob):
    """Maintains a scoreboard per innings, where a correction supersedes the earlier entry.

    All entries are appended to a log, from which each batch recomputes the matches it affects.
    ``buckets`` must not change for the lifetime of the job directory.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        super().__init__(spark, folder)
        bucket_expr = _bucket("match_id", buckets)
        self._balls = LogTable(
            spark,
            f"{folder}/balls",
            SCORED_BALLS_SCHEMA,
            INNINGS_KEY,
            partition=bucket_expr,
        )
        self._board = UpsertTable(
            spark, f"{folder}/scoreboard", SCOREBOARD_SCHEMA, INNINGS_KEY
        )

    def prepare(self, deliveries_df: DataFrame) -> DataFrame:
        entries_df = conform_to_deliveries_schema(deliveries_df).filter(HAS_POSITION)
        return stage_deliveries(entries_df).select(
            StructType.fromDDL(SCORED_BALLS_SCHEMA).names
        )

    def publish(self, batch_df: DataFrame, label: str) -> None:
        entries_df = self._balls.rows_of(self._balls.update(batch_df, label))
        self._board.update(_build_scoreboard(get_latest_entries(entries_df)), label)

    def result(self) -> DataFrame:
        return self._board.read()


class BattingJob(StreamJob):
    """Base class for jobs that join batting scores to static match data, staged on first use."""

    def __init__(self, raw_matches: DataFrame, folder: str):
        super().__init__(raw_matches.sparkSession, folder)
        self._raw_matches = raw_matches

    @cached_property
    def _matches(self) -> DataFrame:
        keys = ["match_id"]
        path = f"{self.folder}/matches"
        table = StoredTable(
            self.spark, path, DATED_MATCHES_SCHEMA, sort_by=keys, looked_up_by=keys
        )
        table.replace(
            first_match_rows(self._raw_matches).filter("match_date IS NOT NULL")
        )
        return table.read()

    def _scores(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch's ``runs`` and ``balls`` per batter and match, for dated matches only."""
        deliveries_df = stage_complete_deliveries(
            conform_to_deliveries_schema(batch_df)
        )
        scores = deliveries_df.groupBy(
            "match_id", *aliased_columns(player_name="batter")
        )
        scores = materialize_parquet(
            scores.agg(*aliased_columns(runs="sum(batsman_runs)", balls="count(*)"))
        )
        return null_safe_join(
            scores,
            prefilter_by_batch(self._matches, scores, "match_id"),
            ["match_id"],
            "inner",
        )


class TopBatters(BattingJob):
    """Maintains each season's top run scorers. A batch re-ranks only the seasons it affects."""

    def __init__(
        self, raw_matches: DataFrame, folder: str, top: int = LEADERBOARD_SIZE
    ):
        super().__init__(raw_matches, folder)
        self._top = top
        keys = ["season", "player_name"]
        self._totals = AggregateTable(
            self.spark,
            f"{folder}/totals",
            SEASON_TOTALS_SCHEMA,
            keys,
            partition="season",
        )
        self._leaders = UpsertTable(
            self.spark, f"{folder}/leaders", LEADERBOARD_SCHEMA, ["season"]
        )

    def publish(self, batch_df: DataFrame, label: str) -> None:
        grouped_scores = self._scores(batch_df).groupBy("player_name", "season")
        increments_df = self._totals.update(
            grouped_scores.agg(*sum_columns("runs", "balls")), label
        )
        totals_df = self._totals.rows_of(increments_df)
        leaders_df = top_n_with_ties(
            totals_df, ["season"], "runs", self._top, "season_rank"
        )
        self._leaders.update(leaders_df, label)

    def result(self) -> DataFrame:
        return self._leaders.read()


class PlayerForm(BattingJob):
    """Maintains recent and career averages per batter. A batch upserts only the batters in it.

    ``buckets`` must not change for the lifetime of the job directory.
    """

    def __init__(self, raw_matches: DataFrame, folder: str, buckets: int = NUM_BUCKETS):
        super().__init__(raw_matches, folder)
        keys = ["player_name", "match_id", "match_date"]
        bucket_expr = _bucket("player_name", buckets)
        self._runs = AggregateTable(
            self.spark,
            f"{folder}/scores",
            MATCH_SCORES_SCHEMA,
            keys,
            partition=bucket_expr,
        )
        self._form = UpsertTable(
            self.spark, f"{folder}/form", FORM_SCHEMA, ["player_name"]
        )

    def publish(self, batch_df: DataFrame, label: str) -> None:
        career_scores_df = self._runs.rows_of(
            self._runs.update(self._scores(batch_df), label)
        )
        extra_aggs = {
            "matches": "count_if(NOT is_recent)",
            "last_match_date": "max(match_date)",
        }
        self._form.update(compute_form(career_scores_df, **extra_aggs), label)

    def result(self) -> DataFrame:
        return self._form.read()


def _bucket(key: str, buckets: int) -> str:
    return f"pmod(xxhash64({key}), {buckets:d})"


def _build_scoreboard(deliveries_df: DataFrame) -> DataFrame:
    innings_df = deliveries_df.groupBy(*INNINGS_KEY).agg(
        *aliased_columns(
            score="sum(total_runs)",
            wickets="count_if(is_wicket)",
            legal_balls="count_if(is_legal)",
            latest="max(struct(over_num AS last_over, ball_num AS last_ball, batter, bowler))",
        )
    )
    return innings_df.select("*", "latest.*")
