"""Bulk-synchronous best-fit bin packing of document chunks into fixed-length sequences.

Each superstep range-sorts the pending chunks together with the gaps (free space) in open sequences,
largest first. Treating a gap as an opening bracket and a chunk as a closing one, bracket matching
assigns each chunk the tightest gap not taken by a higher-ranked chunk. Bracket depth is a
distributed prefix sum, so all chunks are matched in parallel. The gaps are then updated and
unmatched chunks are retried. The driver collects only the counts per size.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from creaseline.llm.frames import unique_column_name
from creaseline.operators.partitioning import estimate_num_partitions
from creaseline.operators.running import with_running_totals
from creaseline.session import changed_settings, materialize_parquet


def pack_best_fit(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Every row is placed once, including duplicates; ties on length favour the earlier row. Rows
    whose ``length`` is null or outside 1 to ``capacity`` cannot be placed and get nulls. Other
    columns are preserved unless they share an output column's name. Empty input gives empty output.
    """
    row_id_col = unique_column_name(chunks, "row")
    indexed = chunks.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    indexed = materialize_parquet(indexed)
    # No two long chunks can share a sequence, so each starts its own, with an even id.
    is_long = f"length BETWEEN {capacity // 2 + 1} AND {capacity}"
    state = indexed.filter(f"length BETWEEN 1 AND {capacity - 1}").selectExpr(
        f"IF({is_long}, NULL, {row_id_col}) AS row",
        f"IF({is_long}, 2 * {row_id_col}, NULL) AS sequence_id",
        f"bigint(IF({is_long}, {capacity} - length, length)) AS size",
    )
    placements = [
        indexed.filter(is_long).selectExpr(
            row_id_col, f"2 * {row_id_col} AS sequence_id", "0L AS offset"
        )
    ]
    spark, num_opened = chunks.sparkSession, 0
    while (counts := _counts_by_size(state, capacity))[0].any():
        pending, gaps = counts
        gaps[capacity] += (num_new := _min_new_sequences(pending, gaps))
        new_sequences = spark.range(
            num_opened, num_opened := num_opened + num_new
        ).selectExpr(
            "bigint(NULL) AS row", "2 * id + 1 AS sequence_id", f"{capacity}L AS size"
        )
        active_state = state.filter(f"size >= {np.flatnonzero(pending)[0]}").union(
            new_sequences
        )
        places = _places(pending, gaps)
        # The driver samples rows for every range partition, so scale the partition count to the
        # rows left to sort.
        num_partitions = estimate_num_partitions(
            int(pending.sum() + gaps @ np.maximum(places, 1))
        )
        num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
        with changed_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            # A checkpoint would propagate the planner's size estimate, which each superstep squares.
            state = materialize_parquet(
                _apply_placements(_sweep(active_state, places), active_state, capacity)
            )
        placements.append(
            state.filter("offset IS NOT NULL").select("row", "sequence_id", "offset")
        )
        state = state.filter("offset IS NULL").drop("offset")
    # Force a sort-merge join: there is one placement per chunk, and their Parquet size greatly
    # underestimates their broadcast size.
    return indexed.join(
        reduce(DataFrame.union, placements).hint("merge"), row_id_col, "left"
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` into one row per sequence, with the chunk offsets in ``starts``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.offset AS starts",
        )
    )


def _counts_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    """Count the pending chunks and the gaps of each size."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in state.groupBy(isnull("row"), "size").count().collect():
        counts[int(is_gap), size] = count
    return counts


def _min_new_sequences(pending: np.ndarray, gaps: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, from pending chunk volume and count.

    While large chunks are pending, sequences are opened only for those, so that they are paired
    with each other and leave large gaps for the rest.
    """
    capacity = len(gaps) - 1
    sizes = np.arange(len(gaps))
    lengths = np.flatnonzero(pending)
    if 5 * lengths[-1] > capacity:
        lengths = lengths[3 * lengths > 2 * lengths[-1]]
    lower_bound = 0
    for min_length in lengths:
        excess_volume = (pending - gaps)[min_length:] @ sizes[min_length:]
        excess_count = pending[min_length:].sum() - gaps @ (sizes // min_length)
        lower_bound = max(
            lower_bound,
            -(-excess_volume // capacity),
            -(-excess_count // (capacity // min_length)),
        )
    return int(lower_bound)


def _places(pending: np.ndarray, gaps: np.ndarray) -> list[int]:
    """Return the number of chunks a gap of each size accepts in one superstep.

    The limit assumes the longest chunk that fits the gap, so any assigned chunks will fit
    together. It is capped at the gap's share of the chunks left unassigned by smaller gaps.
    """
    places = [0] * len(gaps)
    max_length = 0
    unassigned = 0
    for size, (num_chunks, num_gaps) in enumerate(zip(pending.tolist(), gaps.tolist())):
        max_length = size if num_chunks else max_length
        unassigned = unassigned + num_chunks
        if num_gaps and unassigned:
            places[size] = min(size // max_length, -(-unassigned // num_gaps))
            unassigned = max(0, unassigned - places[size] * num_gaps)
    return places


def _sweep(state: DataFrame, places: list[int]) -> DataFrame:
    """Return each pending chunk with the ``sequence_id`` of its matched gap, or null if unmatched."""
    slots_expr = f"array_repeat(1, array({', '.join(map(str, places))})[int(size)])"
    gap_slots = state.filter("row IS NULL").selectExpr(
        "*", f"explode({slots_expr}) AS step"
    )
    pending_chunks = state.filter("row IS NOT NULL").withColumn("step", lit(-1))
    sort_keys = [desc("size"), desc("step"), "sequence_id", "row"]
    # Opening and closing brackets alternate at each depth, so a window partition has at most two
    # rows per size.
    depth_window = Window.partitionBy(expr("depth - least(step, 0)")).orderBy(
        *sort_keys
    )
    return (
        with_running_totals(
            gap_slots.union(pending_chunks), [], sort_keys, depth="step"
        )
        .select(
            "row", lag("sequence_id").over(depth_window).alias("sequence_id"), "size"
        )
        .filter("row IS NOT NULL")
    )


def _apply_placements(
    assignments: DataFrame, state: DataFrame, capacity: int
) -> DataFrame:
    """Compute the ``offset`` of each matched chunk and shrink each gap by the space used."""
    sequence_window = Window.partitionBy(
        expr("coalesce(sequence_id, -1 - row)")
    ).orderBy("row")
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_gap, size = isnull("row"), col("size")
    free_space = F.sum(when(is_gap, size).otherwise(-size))
    is_assigned = ~is_gap & isnotnull("sequence_id")
    return assignments.union(state.filter(is_gap)).select(
        "row",
        "sequence_id",
        when(is_gap, free_space.over(unbounded_window)).otherwise(size).alias("size"),
        when(is_assigned, capacity - free_space.over(sequence_window) - size).alias(
            "offset"
        ),
    )
