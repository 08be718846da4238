"""Shard assignment using consistent hashing with bounded loads (Mirrokni et al., 2018).

Each shard has many virtual nodes on a hash ring, and a key maps to the first node clockwise of its
hash. If that node's shard is full, the key overflows clockwise. All keys in one arc of the ring
share a probe sequence, so overflow is computed from per-arc counts, and a key's rank within its arc
then determines its shard and slot.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from creaseline.functions.columns import aliased_columns
from creaseline.llm.arrays import GOLDEN_GAMMA, mix64
from creaseline.llm.frames import unique_column_name
from creaseline.operators.running import with_running_totals
from creaseline.session import materialize_parquet

ROUTES_SCHEMA = "arc INT, first_rank BIGINT, keys BIGINT, shard INT, first_slot BIGINT"


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    nodes: int = 512,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean
    by that fraction, so fewer keys overflow. ``nodes`` is the number of virtual nodes per shard.

    Every row is assigned exactly once. Rows with an equal or null ``key`` hash to the same point,
    are ranked in input order, and overflow as usual. Existing ``shard`` and ``slot`` columns are
    replaced; other columns are preserved and shuffled once. Empty input produces empty output.
    """
    points, node_shards = build_hash_ring(shards, nodes)
    position_col = unique_column_name(df, "place")
    key_hash = xxhash64(key)
    fields = aliased_columns(
        row=monotonically_increasing_id(),
        point=key_hash,
        arc=_find_ring_arc(key_hash, points),
    )
    indexed = materialize_parquet(
        df.drop("shard", "slot").withColumn(position_col, struct(*fields))
    )
    ring_positions = indexed.select(f"{position_col}.*")
    arc_counts = dict(ring_positions.groupBy("arc").count().collect())
    capacities = _shard_capacities(sum(arc_counts.values()), shards, slack)
    # Each route exhausts an arc or fills a shard, so there are at most (nodes + 1) * shards routes.
    routes = df.sparkSession.createDataFrame(
        list(_route_arcs_to_shards(arc_counts, node_shards, capacities)), ROUTES_SCHEMA
    )
    assignments = (
        with_running_totals(ring_positions, ["arc"], ["point", "row"], rank="1")
        .join(broadcast(routes), "arc")
        .filter("rank >= first_rank AND rank < first_rank + keys")
        .selectExpr(
            f"row AS {position_col}", "shard", "first_slot + rank - first_rank AS slot"
        )
    )
    return (
        indexed.withColumn(position_col, col(position_col)["row"])
        .join(assignments, position_col)
        .drop(position_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with rows in slot order when files are sorted by name."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def build_hash_ring(shards: int, nodes: int) -> tuple[np.ndarray, list[int]]:
    """Return the virtual nodes' ring points in clockwise order, and the shard that owns each.

    A shard's points do not depend on the number of shards.
    """
    points = mix64(
        np.arange(1, shards * nodes + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ).view(np.int64)
    order = np.argsort(points)
    return points[order], (order // nodes).tolist()


def _find_ring_arc(key_hash: Column, points: np.ndarray) -> Column:
    @arrow_udf("int")
    def find_next_node(hashes: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(points, hashes.to_numpy()) % len(points), pa.int32()
        )

    return find_next_node(key_hash)


def _shard_capacities(total_rows: int, shards: int, slack: float) -> list[int]:
    if slack > 0:
        return [math.ceil((1 + slack) * total_rows / shards)] * shards
    return [
        total_rows // shards + (shard < total_rows % shards) for shard in range(shards)
    ]


def _route_arcs_to_shards(
    arc_counts: dict[int, int], node_shards: list[int], capacities: list[int]
) -> Iterator[tuple]:
    """Yield routes by advancing all arcs clockwise one node at a time, assigning nearest keys first."""
    loads, assigned_counts, hops = (
        [0] * len(capacities),
        dict.fromkeys(sorted(arc_counts), 0),
        0,
    )
    while assigned_counts:
        for arc, n_assigned in assigned_counts.items():
            shard = node_shards[(arc + hops) % len(node_shards)]
            if n_keys := min(
                arc_counts[arc] - n_assigned, capacities[shard] - loads[shard]
            ):
                yield arc, n_assigned + 1, n_keys, shard, loads[shard]
                loads[shard] += n_keys
                assigned_counts[arc] += n_keys
        assigned_counts = {
            arc: count
            for arc, count in assigned_counts.items()
            if count < arc_counts[arc]
        }
        hops += 1
