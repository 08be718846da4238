"""Warehouse maintenance tests: small batches, late-arriving dimensions, amendments, compaction."""

import pytest

from creaseline.functions import keys
from creaseline.plans.reports.matches import match_header
from creaseline.plans.warehouse import queries
from creaseline.plans.warehouse.amendments import restate_matches
from creaseline.plans.warehouse.star import Warehouse
from tests.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    rows_of,
    count_scanned_rows,
)
from tests.made_up import ball, match


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def test_compaction_writes_one_file_per_small_season(spark, awkward_dir):
    seasons_df = queries.compact_fact_table(spark, awkward_dir)
    counts_df = seasons_df.select("season", "matches", "balls", "total_runs")
    assert_matches_reference_sql(
        counts_df, queries.compact_fact_table, awkward_dir, "season_balls"
    )
    assert all(row.files_before > row.files_after == 1 for row in seasons_df.collect())


def test_lookups_skip_row_groups_before_and_after_compaction(spark, warehouse):
    fact_table = warehouse.fact_deliveries
    balls_df = spark.range(0, 60_000, 1, 10).selectExpr(
        "id AS entry_no",
        "hash(id DIV 200) AS match_id",
        "2020 AS season",
        "date_from_unix_date(INT(id DIV 200)) AS match_date",
        "md5(STRING(id DIV 20)) AS batter",
    )
    for parity in (0, 1):
        fact_table.append(balls_df.filter(f"entry_no % 2 = {parity}"))
    target_row = balls_df.filter("entry_no = 31234").first()
    before_df = fact_table.read()
    fact_table.compact(file_bytes=100_000)
    assert_same_rows(
        *(
            df.select("delivery_key", "entry_no")
            for df in (fact_table.read(), before_df)
        )
    )
    for df in (before_df, fact_table.read()):
        for column in ("match_id", "batter"):
            assert (
                0
                < count_scanned_rows(df.filter(df[column] == target_row[column]))
                < 15_000
            )


def test_small_batch_avoids_full_scan_of_large_dimension(spark, warehouse):
    players_df = spark.range(0, 50_000, 1, 10).selectExpr(
        "md5(STRING(id)) AS player_name"
    )
    table = warehouse.dim_player
    table.append(players_df.withColumn("player_key", table.key_of("player_name")))
    assert 0 < count_scanned_rows(table.near(players_df.limit(1))) <= 10_000
