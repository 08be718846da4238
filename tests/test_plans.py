"""Tests for the physical plan properties that jobs need to scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from creaseline.catalog import all_queries
from creaseline.cli import REPORTS
from creaseline.operators.joins import semi_join, null_safe_join
from creaseline.plans import staging
from creaseline.plans.warehouse.dimensions import load_dimensions
from creaseline.plans.warehouse.star import Warehouse
from tests.compare import assert_matches_reference_sql, assert_same_rows

QUERIES = all_queries()
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
PER_MATCH_QUERIES = [
    "batting_scorecards",
    "bowling_figures",
    "hat_tricks",
    "partnerships",
    "over_progression",
    "irregular_overs",
]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000", **NO_BROADCAST_SETTINGS})


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_broadcasts_single_partitions_and_python_udfs(
    spark, awkward_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython|remark", plan)


def test_deliveries_are_partially_aggregated_before_shuffle(spark, awkward_dir):
    plan_above_scan = get_physical_plan(
        QUERIES["top_batters"](spark, awkward_dir)
    ).partition("raw_deliveries")[0]
    assert "partial_sum" in plan_above_scan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("name", "argument", "pushed"),
    [
        ("player_batting_card", "bo", "EqualTo(batter,Bo)"),
        ("player_bowling_card", "bo", "EqualTo(bowler,Bo)"),
        ("match_innings_summary", -7, "EqualTo(match_id,-7)"),
    ],
)
def test_lookup_filter_is_pushed_down_to_deliveries_scan(
    spark, awkward_dir, name, argument, pushed
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir, argument))
    (scan,) = [line for line in plan.splitlines() if "raw_deliveries" in line]
    assert pushed in scan


def test_join_with_unwritten_table_is_eliminated(spark, awkward, tmp_path):
    empty_df = Warehouse(spark, str(tmp_path)).dim_match.read()
    assert "raw_deliveries" not in get_physical_plan(
        semi_join(empty_df, awkward.deliveries, ["match_id"])
    )


def test_season_filter_is_pushed_down_to_deliveries_scan(spark, awkward_dir):
    for name in ("season_player_form", "top_batters", "top_bowlers", "venue_scoring"):
        plan = get_physical_plan(QUERIES[name](spark, awkward_dir, 2023))
        assert all(
            "In(match_id" in line
            for line in plan.splitlines()
            if "raw_deliveries" in line
        )


def test_scorecard_filters_by_player_before_aggregating(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["player_scorecard"](spark, awkward_dir, "bo"))
    scans = [line for line in plan.splitlines() if "raw_deliveries" in line]
    assert [re.search(r"EqualTo\((\w+),Bo\)", scan)[1] for scan in scans] == [
        "batter",
        "bowler",
    ]


def test_backslash_in_name_pattern_matches_literally(spark, awkward_dir):
    result_df = QUERIES["find_player"](spark, awkward_dir, "%neil \\ j_")
    assert_same_rows(result_df, [("O'Neil \\ Jr",)])
    assert not QUERIES["player_scorecard"](spark, awkward_dir, "%neil \\ j_").isEmpty()
    assert QUERIES["player_scorecard"](spark, awkward_dir, "bo\\").isEmpty()


@pytest.mark.parametrize("name", PER_MATCH_QUERIES)
def test_per_match_queries_shuffle_once(spark, awkward_dir, name):
    assert get_physical_plan(QUERIES[name](spark, awkward_dir)).count("Exchange") == 1


@pytest.mark.parametrize("name", [*PER_MATCH_QUERIES, "merge_ball_corrections"])
def test_skewed_match_handling_preserves_results(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(staging, "CROWDED_MATCH_ROWS", 1000)
    assert_matches_reference_sql(
        QUERIES[name](spark, awkward_dir), QUERIES[name], awkward_dir
    )


def test_join_with_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 50_000, 1, 8).selectExpr("if(id % 4 = 0, id, 0) AS key", "id")
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)
