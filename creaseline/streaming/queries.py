"""Backfill the streaming jobs from a feed directory in three batches, split by load date.

Each job is stopped and resumed between batches, and receives only the columns that it reads.
"""

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.staging import POSITION_COLUMNS
from creaseline.plans.warehouse.dimensions import load_dimensions
from creaseline.plans.warehouse.queries import AS_OF, BATCH_CUTOFF_DATES
from creaseline.plans.warehouse.star import Warehouse
from creaseline.session import create_scratch_folder
from creaseline.sources.feeds import Feeds
from creaseline.streaming.boards import LiveInnings, PlayerForm, TopBatters
from creaseline.streaming.ingest import Deduplicate, FactIngest
from creaseline.streaming.pace import PlaySessions, ScoringWindows
from creaseline.streaming.pairing import MatchBallJoin

ENTRY_COLUMNS = ("entry_no", *POSITION_COLUMNS, "total_runs")
BATTING_COLUMNS = (*POSITION_COLUMNS, "batter", "bowler", "batsman_runs")
TIMED_BALL_COLUMNS = ("match_id", "bowled_at", "total_runs")
WICKET_COLUMNS = ("is_wicket", "player_dismissed")


def _entries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return Feeds(spark, data_dir).deliveries.select(*columns, "load_date")


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream balls into a warehouse preloaded with matches, and count them by ingestion outcome."""
    feeds = Feeds(spark, data_dir)
    folder = create_scratch_folder(spark, "ingest")
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    load_dimensions(warehouse, feeds.matches, None, AS_OF)
    return FactIngest(warehouse, folder, AS_OF).replay(
        BATCH_CUTOFF_DATES, feeds.deliveries
    )


def stream_dedup_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ball stream, emitting each entry exactly once."""
    entries = _entries(spark, data_dir, *ENTRY_COLUMNS)
    job = Deduplicate(
        spark, create_scratch_folder(spark, "dedup"), entries.schema.toDDL()
    )
    return job.replay(BATCH_CUTOFF_DATES, entries)


def stream_match_ball_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join balls and match rows that arrive within 30 days of each other, in either order."""
    entries = _entries(spark, data_dir, "entry_no", "match_id", "total_runs")
    job = MatchBallJoin(spark, create_scratch_folder(spark, "join"))
    return job.replay(BATCH_CUTOFF_DATES, Feeds(spark, data_dir).matches, entries)


def stream_scoring_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, wickets and boundaries per match over sliding 30-minute windows."""
    entries = _entries(
        spark, data_dir, *TIMED_BALL_COLUMNS, "batsman_runs", *WICKET_COLUMNS
    )
    return ScoringWindows(spark, create_scratch_folder(spark, "windows")).replay(
        BATCH_CUTOFF_DATES, entries
    )


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each match into periods of continuous play, split by innings breaks and rain."""
    entries = _entries(spark, data_dir, *TIMED_BALL_COLUMNS)
    return PlaySessions(spark, create_scratch_folder(spark, "sessions")).replay(
        BATCH_CUTOFF_DATES, entries
    )


def stream_live_innings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoreboard for each innings, with corrections applied."""
    scoring_columns = (
        "batter",
        "bowler",
        "total_runs",
        "wides",
        "noballs",
        *WICKET_COLUMNS,
    )
    entries = _entries(spark, data_dir, "entry_no", *POSITION_COLUMNS, *scoring_columns)
    return LiveInnings(spark, create_scratch_folder(spark, "scoreboard")).replay(
        BATCH_CUTOFF_DATES, entries
    )


def stream_top_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 run scorers per season, updated incrementally as balls arrive."""
    job = TopBatters(
        Feeds(spark, data_dir).matches, create_scratch_folder(spark, "leaders")
    )
    return job.replay(BATCH_CUTOFF_DATES, _entries(spark, data_dir, *BATTING_COLUMNS))


def stream_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's form, updated incrementally with no cutoff for late-arriving balls."""
    job = PlayerForm(
        Feeds(spark, data_dir).matches, create_scratch_folder(spark, "form")
    )
    return job.replay(BATCH_CUTOFF_DATES, _entries(spark, data_dir, *BATTING_COLUMNS))
