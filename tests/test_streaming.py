"""Tests that streaming jobs are independent of batch boundaries and recover from failed batches."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import floor, rand

from creaseline.plans.warehouse.dimensions import load_dimensions
from creaseline.plans.warehouse.star import Warehouse
from creaseline.session import materialize_parquet
from creaseline.streaming import boards, ingest, pace, queries
from creaseline.streaming.pairing import MatchBallJoin
from tests.compare import assert_matches_reference_sql, assert_same_rows, unreadable
from tests.made_up import DAY, ball, match

NOON = datetime(2020, 4, 18, 12, tzinfo=timezone.utc)


def fact_ingest(feeds, folder):
    warehouse = Warehouse(feeds.spark, f"{folder}/warehouse")
    load_dimensions(warehouse, feeds.matches, None, DAY)
    return ingest.FactIngest(warehouse, folder, DAY)


JOBS = {
    "stream_fact_ingest": fact_ingest,
    "stream_dedup_balls": lambda feeds, folder: ingest.Deduplicate(feeds.spark, folder),
    "stream_scoring_windows": lambda feeds, folder: pace.ScoringWindows(
        feeds.spark, folder
    ),
    "stream_play_sessions": lambda feeds, folder: pace.PlaySessions(
        feeds.spark, folder
    ),
    "stream_live_innings": lambda feeds, folder: boards.LiveInnings(
        feeds.spark, folder
    ),
    "stream_top_batters": lambda feeds, folder: boards.TopBatters(
        feeds.matches, folder
    ),
    "stream_player_form": lambda feeds, folder: boards.PlayerForm(
        feeds.matches, folder
    ),
    "stream_match_ball_join": lambda feeds, folder: MatchBallJoin(feeds.spark, folder),
}


@pytest.mark.parametrize("name", JOBS)
def test_recovers_from_failure_after_write_with_random_batches(
    awkward, tmp_path, monkeypatch, name
):
    """Random batching covers cross-batch duplicates, early corrections and out-of-order rows."""
    feeds = [awkward.matches] * (name == "stream_match_ball_join") + [
        awkward.deliveries
    ]
    batched_feeds = [
        materialize_parquet(feed.withColumn("batch", floor(2 * rand(1))))
        for feed in feeds
    ]
    batches = [
        [df.filter(f"batch = {n}").drop("batch") for df in batched_feeds]
        for n in range(3)
    ]
    job = JOBS[name](awkward, str(tmp_path))
    job.deliver(*batches[0])
    original_publish = job.publish

    def publish_then_fail(batch_df, label):
        original_publish(batch_df, label)
        raise ConnectionError("stopped before the progress was saved")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(job, "publish", publish_then_fail)
        job.deliver(*batches[1])
    job.deliver(*batches[2])
    assert not (tmp_path / "progress" / "state").exists()

    result_df = job.result()
    if name == "stream_dedup_balls":
        result_df = result_df.select(*queries.ENTRY_COLUMNS, "load_date")
    assert_matches_reference_sql(result_df, getattr(queries, name), awkward.folder)


def test_restart_with_fresh_checkpoint_does_not_skip_batches(spark, feeds_of, tmp_path):
    feeds = feeds_of(raw_matches=[match()], raw_deliveries=[ball(runs=4), ball(runs=6)])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    folder = tmp_path / "ingest"
    load_dimensions(warehouse, feeds.matches, None, DAY)
    job = ingest.FactIngest(warehouse, str(folder), DAY)
    job.deliver(feeds.deliveries.filter("entry_no = 1"))
    folder.rename(tmp_path / "archived")
    job.deliver(feeds.deliveries.filter("entry_no = 2"))
    assert_same_rows(job.result(), [(1, DAY, 2, 0, 10)])


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_fact_ingest", "warehouse/fact_deliveries"),
        ("stream_live_innings", "balls"),
        ("stream_top_batters", "totals"),
        ("stream_player_form", "scores"),
    ],
)
def test_single_match_batch_prunes_other_partitions(feeds_of, tmp_path, name, table):
    matches = [match(match_id, season=str(2015 + match_id)) for match_id in range(6)]
    balls = [
        ball(match_id, 4, batter=f"Batter {match_id}") for match_id in (*range(6), 0)
    ]
    feeds = feeds_of(raw_matches=matches, raw_deliveries=balls)
    job = JOBS[name](feeds, str(tmp_path))
    job.deliver(feeds.deliveries.filter("entry_no = 1"))
    (target_partition,) = {
        file.parent.name for file in tmp_path.glob(f"{table}/*/*/*.parquet")
    }
    job.deliver(feeds.deliveries.filter("match_id > 0"))
    files = tmp_path.glob(f"{table}/*/*/*.parquet")
    with unreadable(file for file in files if file.parent.name != target_partition):
        job.deliver(feeds.deliveries.filter("entry_no = 7"))
    assert_matches_reference_sql(job.result(), getattr(queries, name), feeds.folder)


def test_late_event_merges_two_sessions(spark, feeds_of, tmp_path):
    def make_deliveries(*minute_offsets):
        balls = [
            ball(bowled_at=NOON + timedelta(minutes=offset))
            for offset in minute_offsets
        ]
        return feeds_of(raw_deliveries=balls).deliveries

    job = pace.PlaySessions(spark, str(tmp_path))
    job.deliver(make_deliveries(0, 20, 30.1))
    assert_same_rows(job.result().select("balls"), [(1,), (1,), (1,)])
    job.deliver(make_deliveries(10))
    assert_same_rows(job.result().select("balls"), [(3,), (1,)])


def test_sessions_span_midnight_regardless_of_time_bucket_alignment(
    spark, feeds_of, tmp_path
):
    midnights = [NOON + timedelta(days=day, hours=12) for day in range(7)]
    event_times = [
        midnight + timedelta(minutes=offset)
        for midnight in midnights
        for offset in (-1, 4, 11, 30)
    ]
    job = pace.PlaySessions(spark, str(tmp_path), gap_minutes=7)
    job.deliver(
        feeds_of(
            raw_deliveries=[ball(bowled_at=time) for time in event_times]
        ).deliveries
    )
    assert_same_rows(job.result().select("balls"), [(3,), (1,)] * 7)


def test_stream_stream_join_handles_out_of_order_data(spark, feeds_of, tmp_path):
    job = MatchBallJoin(spark, str(tmp_path))

    def process_batch(matches, balls):
        feeds = feeds_of(raw_matches=matches, raw_deliveries=balls)
        job.deliver(feeds.matches, feeds.deliveries)

    def offset_date(days):
        return DAY + timedelta(days=days)

    process_batch(
        [],
        [ball(1, 1, load_date=offset_date(days)) for days in (-31, -30, 30, 31, 900)],
    )
    process_batch(
        [match(1), match(2, load_date=offset_date(900))],
        [ball(3, load_date=offset_date(900))],
    )
    assert_same_rows(job.result(), [(1, 1, "Oval", 2, 1, 2)])
    process_batch([], [ball(1, 4)])
    assert_same_rows(job.result(), [(1, 1, "Oval", 3, 1, 6)])
