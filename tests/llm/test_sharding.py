"""Tests for consistent-hash sharding: load balance, ring order and key movement on resharding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from creaseline.llm import queries
from creaseline.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, add_conflicting_columns


def assert_balanced(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1


def test_shards_sample_corpus_evenly(spark, sample_dir, sample_rows):
    result_df = queries.ring_shards(spark, sample_dir)
    assert_balanced(result_df.collect(), 24)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sample_rows
    ]
    assert_same_rows(result_df.drop("shard", "slot"), expected)


def test_clockwise_probing_skips_only_full_shards(spark):
    keys_df = spark.range(3000).selectExpr("id AS doc_id", "xxhash64(id) AS point")
    rows = assign_shards(keys_df, 10, slack=0.1, nodes=4).collect()
    ring_points, ring_shards = build_hash_ring(10, 4)
    loads = Counter(row.shard for row in rows)
    skipped_shards = set()
    for row in rows:
        probe_order = np.roll(
            ring_shards, -np.searchsorted(ring_points, row.point)
        ).tolist()
        skipped_shards.update(probe_order[: probe_order.index(row.shard)])
    assert skipped_shards and {loads[shard] for shard in skipped_shards} == {
        max(loads.values())
    }
    assert max(loads.values()) <= 331


def test_adding_shard_moves_few_keys_and_repartitioning_moves_none(spark):
    keys_df = spark.range(50_000).withColumnRenamed("id", "doc_id")
    before_df = assign_shards(keys_df, 24)
    after_df = assign_shards(keys_df, 25)
    assert before_df.join(after_df, ["doc_id", "shard"], "anti").count() < 0.09 * 50_000
    assert_same_rows(assign_shards(keys_df.repartition(5), 24), before_df)


def test_balances_hot_key_and_edge_case_rows_across_shards(docs_of, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = EDGE_CASE_ROWS + [(8, "hot")] * 500
    assigned_rows = assign_shards(
        add_conflicting_columns(docs_of(rows), "shard", "arc", "place"), 7
    ).collect()
    assert_balanced(assigned_rows, 7)
    assert_same_rows(
        [row[:4] for row in assigned_rows], [(*row, "mine", "mine") for row in rows]
    )
    assert assign_shards(docs_of([]), 7).collect() == []


def test_writes_each_shard_in_slot_order(docs_of, tmp_path):
    write_shards(assign_shards(docs_of(["text"] * 90), 3), f"{tmp_path}/shards")
    for shard in range(3):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))
