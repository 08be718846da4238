"""Tests for repeated, overlapping, out-of-order and failed warehouse loads."""

from collections import Counter

import pytest
from pyspark.sql.functions import col
from creaseline.plans.warehouse import merges, queries
from creaseline.plans.warehouse.corrections import CorrectedBalls
from creaseline.plans.warehouse.dimensions import load_dimensions
from creaseline.plans.warehouse.star import Warehouse
from tests.compare import assert_matches_reference_sql, rows_of
from tests.made_up import DAY, ball, match

REPORT_ARGUMENTS = {
    "player_batting_card": ["guest%"],
    "player_bowling_card": ["qx%"],
    "match_innings_summary": [0],
}


def snapshot_tables(warehouse: Warehouse) -> dict[str, Counter]:
    return {
        name: Counter(rows_of(table.read()))
        for name, table in warehouse.tables().items()
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def test_profile_merges_preserve_keys_and_are_idempotent(warehouse, awkward):
    def merge_profiles() -> dict[str, Counter]:
        merges.merge_team_profiles(warehouse, awkward.team_updates, DAY)
        merges.merge_venue_profiles(warehouse, awkward.venue_updates)
        merges.merge_player_profiles(warehouse, awkward.player_updates, DAY)
        return snapshot_tables(warehouse)

    load_dimensions(warehouse, awkward.matches, awkward.deliveries, DAY)
    before = snapshot_tables(warehouse)
    after = merge_profiles()
    for name in ("dim_team", "dim_venue", "dim_player"):
        assert {row[:2] for row in before[name]} < {row[:2] for row in after[name]}
    assert merge_profiles() == after


def test_correction_merge_is_order_independent_and_idempotent(spark, awkward, tmp_path):
    corrected_balls = CorrectedBalls(spark, str(tmp_path))
    for is_newer_half in (True, False, True):
        corrected_balls.merge(
            awkward.deliveries.filter((col("entry_no") >= 2500) == is_newer_half)
        )
    assert_matches_reference_sql(
        corrected_balls.read(), queries.merge_ball_corrections, awkward.folder
    )
