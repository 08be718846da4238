"""Test the shuffles, sorts and writes of loads that are too large for a single task."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from creaseline.operators import partitioning
from creaseline.operators.joins import prefiltered_semi_join
from creaseline.plans import staging
from creaseline.plans.warehouse import facts
from creaseline.plans.warehouse.dimensions import load_dimensions
from creaseline.plans.warehouse.star import Warehouse
from creaseline.session import materialize_parquet
from creaseline.sources.feeds import conform_to_deliveries_schema
from creaseline.streaming.ingest import Deduplicate
from tests.compare import assert_same_rows, rows_of
from tests.made_up import DAY, ball, match
from tests.test_plans import NO_BROADCAST_SETTINGS, get_physical_plan


@pytest.fixture
def warehouse(spark, tmp_path, configure) -> Warehouse:
    configure({"spark.sql.maxMetadataStringLength": "10000", **NO_BROADCAST_SETTINGS})
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def writes(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame write."""
    plans = []

    def capture_plan(writer, df, original_init=DataFrameWriter.__init__):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture
def batch_of(warehouse, feeds_of):
    """Return a delivery batch factory that seeds the warehouse dimensions with one match."""

    def build_batch(deliveries):
        feeds = feeds_of(raw_matches=[match()], raw_deliveries=deliveries)
        if not warehouse.dim_match.commits():
            load_dimensions(warehouse, feeds.matches, feeds.deliveries, DAY)
        return facts.BallBatch(warehouse, feeds.deliveries, feeds.matches)

    return build_batch


def test_overlapping_load_shuffles_input_once(warehouse, batch_of, writes, monkeypatch):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 120)
    batch_of([ball(entry_no=1)]).store_facts()
    writes.clear()
    batch_of([ball(entry_no=entry_no) for entry_no in (1, 1, 2)]).store_facts()
    (scan_plan,) = [
        plan for plan in writes if "raw_deliveries" in plan and "batter" in plan
    ]
    assert scan_plan.count("raw_deliveries") == 1
    assert "Exchange hashpartitioning" not in writes[-1]
    assert_same_rows(
        warehouse.fact_deliveries.read().select("entry_no"), [(1,), (1,), (2,)]
    )


@pytest.mark.parametrize("rows_per_task", [2, 9], ids=["crowded", "dealt"])
def test_resumed_load_writes_only_missing_rows(
    warehouse, batch_of, monkeypatch, rows_per_task
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", rows_per_task)
    deliveries = [ball(entry_no=entry_no) for entry_no in (1, 2, 2, 2, 3)]
    batch_of(deliveries[:2]).store_facts()
    resumed_batch = batch_of(
        [*deliveries, ball(entry_no=1, batter=""), ball(None), ball(7)]
    )
    expected = [(2, None), (2, None), (3, None)]
    expected += [(1, "no_batter"), (7, "no_match_id"), (8, "unknown_match")]
    assert_same_rows(resumed_batch._judged.select("entry_no", "reason"), expected)
    for _ in range(2):
        resumed_batch.store_facts()
        stored = warehouse.fact_deliveries.read().select("entry_no")
        assert_same_rows(stored, [(row["entry_no"],) for row in deliveries])


def test_deliveries_are_sorted_in_small_splits(spark, warehouse, configure):
    configure({"spark.sql.files.openCostInBytes": "4m"})
    num_files = 3 * spark.sparkContext.defaultParallelism
    warehouse.fact_deliveries.append(
        materialize_parquet(spark.range(0, num_files, 1, num_files).toDF("entry_no"))
    )
    assert warehouse.fact_deliveries.files().count() == num_files


def test_large_file_is_repartitioned_across_tasks(warehouse, batch_of, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(facts, "SMALL_LOAD_ROWS", 40)
    validated = batch_of([ball(match_id) for match_id in range(200)])._judged
    row_counts = [
        count for _, count in rows_of(validated.groupBy("_metadata.file_path").count())
    ]
    assert sum(row_counts) == 200 and max(row_counts) <= 40


def test_fielder_lookup_in_large_dimension_avoids_shuffle(
    warehouse, batch_of, writes, monkeypatch
):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 500)
    deliveries = [ball(batter=f"Batter {i}") for i in range(50)]
    batch_of(
        [*deliveries, ball(fielder="Bo"), ball(fielder="Zo", batting_team="Greens")]
    ).store_facts()
    assert "Exchange hashpartitioning" not in writes[-1]
    with_fielder = warehouse.fact_deliveries.read().filter("fielder IS NOT NULL")
    result = with_fielder.selectExpr(
        "fielder", "fielder_key IS NOT NULL", "batting_team_key IS NOT NULL"
    )
    assert_same_rows(result, [("Bo", True, True), ("Zo", False, False)])


def test_fact_deliveries_file_stays_within_size_limit(spark, warehouse):
    columns = (
        "id AS entry_no",
        "id DIV 250 AS match_id",
        "'Ash' AS batter",
        "'Cy' AS bowler",
    )
    warehouse.fact_deliveries.append(spark.range(0, 100_000, 1, 1).selectExpr(*columns))
    assert warehouse.fact_deliveries.files().first().file_size < 400_000


def test_reading_restated_deliveries_avoids_shuffle(spark, warehouse):
    table = warehouse.fact_deliveries
    deliveries = spark.range(4).toDF("match_id")
    table.append(deliveries)
    table.restate(deliveries.filter("match_id < 2"), deliveries.filter("match_id = 1"))
    assert "SortMergeJoin" not in get_physical_plan(table.read())
    assert_same_rows(table.read().select("match_id"), [(1,), (2,), (3,)])


def test_compaction_sorts_each_file_in_range_partitions(
    spark, warehouse, writes, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    table = warehouse.fact_deliveries
    season = "IF(id < 400, 2020, IF(id < 800, NULL, 2021))"
    deliveries = spark.range(810).selectExpr(
        "hash(id) AS match_id", f"{season} AS season"
    )
    for batch_id in (0, 1):
        table.append(deliveries.filter(f"pmod(match_id, 2) = {batch_id}"))
    before = table.read()
    table.compact()
    assert re.findall(r"rangepartitioning\(.*, (\d+)\)", writes[-1]) == ["4", "4"]
    assert_same_rows(table.read(), before)
    files = Path(table.folder_of(3)).glob("*/*.parquet")
    ids_per_file = [
        pq.ParquetFile(file).read()["match_id"].to_pylist() for file in files
    ]
    assert sorted(map(len, ids_per_file)) == [10, 400, 400]
    assert all(ids == sorted(ids) for ids in ids_per_file)


def test_read_match_facts_avoids_shuffle(warehouse, batch_of):
    batch_of([ball()]).store_facts()
    result = facts.read_match_facts(warehouse, warehouse.dim_match.read())
    assert (
        "Exchange hashpartitioning" not in get_physical_plan(result)
        and result.count() == 1
    )


def test_scratch_retains_timestamp_and_remark_only_for_rejects(batch_of, monkeypatch):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 0)
    fields = {"remark": "made up", "bowled_at": 0}
    validated = batch_of([ball(**fields), ball(7, **fields)])._judged
    result = validated.selectExpr("match_id", "remark", "bowled_at IS NOT NULL")
    assert_same_rows(result, [(1, None, False), (7, "made up", True)])


def test_semi_join_avoids_shuffle_when_keys_exceed_filter_limit(spark, configure):
    configure(NO_BROADCAST_SETTINGS)
    result = prefiltered_semi_join(spark.range(5000), spark.range(1000), "id")
    assert "SortMergeJoin" not in get_physical_plan(result)
    assert_same_rows(result, spark.range(1000))


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    cores = spark.sparkContext.defaultParallelism
    for num_tasks in (2 * cores, 6 * cores):
        deliveries = staging.repartition_by_match(
            spark.range(100 * num_tasks).selectExpr("id DIV 5 AS match_id")
        )
        assert deliveries.rdd.getNumPartitions() == num_tasks


def test_bit_packing_preserves_null_and_out_of_range_values(
    batch_of, writes, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(facts, "SMALL_LOAD_ROWS", 40)
    columns = facts.SMALL_INT_COLUMNS
    values = (None, 0, 30, 31, -1, 2**63 - 1, -(2**63))
    cases = [{name: value} for name in columns for value in values] + [
        dict.fromkeys(columns, 30)
    ]
    deliveries = [
        ball(match_id, **overrides) for match_id, overrides in enumerate(cases)
    ]
    validated = batch_of(deliveries)._judged.select("match_id", *columns)
    assert_same_rows(
        validated, [tuple(map(row.get, validated.columns)) for row in deliveries]
    )
    assert re.search(
        r"Exchange hashpartitioning\(match_id.*\n.* AS _packed", writes[-1]
    )


@pytest.mark.parametrize(("crowded", "reason"), [(None, "no_match_id"), (1, None)])
def test_skewed_match_id_leaves_other_ids_in_bounded_partitions(
    batch_of, writes, monkeypatch, crowded, reason
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 0)
    other_ids = range(2, 52)
    validated = batch_of(
        [ball(crowded)] * 21 + [ball(match_id) for match_id in other_ids]
    )._judged
    assert re.search(r"hashpartitioning\(match_id.*REPARTITION_BY_NUM", writes[-1])
    expected = [(crowded, reason)] * 21 + [
        (match_id, "unknown_match") for match_id in other_ids
    ]
    assert_same_rows(validated.select("match_id", "reason"), expected)


def test_rejects_are_sorted_in_small_splits(
    spark, warehouse, batch_of, configure, monkeypatch
):
    configure({"spark.sql.files.openCostInBytes": "4m"})
    monkeypatch.setattr(facts, "SMALL_LOAD_ROWS", 1)
    num_files = 3 * spark.sparkContext.defaultParallelism
    batch = batch_of([ball(7)] * num_files)
    batch.store_rejects()
    assert warehouse.rejected_deliveries.files().count() == num_files
    original_split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    batch.store()
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_bytes


def test_shuffle_retains_timestamp_and_remark_only_for_rejects(batch_of, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 2)
    fields = {"remark": "made up", "bowled_at": 0}
    deliveries = [
        ball(**fields),
        ball(batter="", **fields),
        ball(7, **fields),
        ball(None, **fields),
    ]
    batch = batch_of(deliveries)
    repartitioned = facts._repartition_by_match(
        batch._entries, batch._matches, len(deliveries)
    )
    result = repartitioned.selectExpr("entry_no", "remark", "bowled_at IS NOT NULL")
    assert_same_rows(
        result,
        [(1, None, False), *((entry_no, "made up", True) for entry_no in (2, 3, 4))],
    )


def test_entry_numbers_compress_well_in_scratch(spark):
    entries = spark.range(0, 200_000, 1, 1).selectExpr("id AS entry_no")
    validated = conform_to_deliveries_schema(entries).selectExpr(
        "*", "STRING(NULL) AS reason"
    )
    assert (
        facts._write_to_scratch(validated)
        .select("_metadata.file_size")
        .first()
        .file_size
        < 50_000
    )


def test_landing_files_stay_within_size_limit(spark, tmp_path):
    columns = ("id AS entry_no", f"DATE'{DAY}' AS load_date")
    entries = spark.range(0, 100_000, 1, 1).selectExpr(*columns)
    job = Deduplicate(spark, str(tmp_path), "entry_no BIGINT, load_date DATE")
    job.deliver(entries)
    assert job.result().count() == 100_000
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("landing/0/*.parquet"))
        < 50_000
    )
