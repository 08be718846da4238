"""Hamming-distance self-join of 64-bit values, using pairwise traversal of a binary trie.

Trie nodes are visited in pairs, and a pair is pruned once the distance between its prefixes exceeds
the budget. For a maximum distance ``k``, the bits are split into ``k + 1`` blocks, and each value
is rotated to start at each block. By the cycle lemma, every matching pair has a rotation in which
the first ``j`` blocks differ in fewer than ``j`` bits, for every ``j``. The budget therefore starts
at zero and grows by one per block, which prunes early without missing any pair.

Spark expands the top levels of the tries until the values under each node pair fit in one task.
Tasks traverse the remaining levels and return only enough edges to connect their matches.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, expr, lit, pmod

from creaseline.llm.arrays import lengths_to_offsets, concat_ranges
from creaseline.llm.tasks import add_package_to_worker_path
from creaseline.operators.joins import null_safe_join
from creaseline.operators.partitioning import fits_broadcast
from creaseline.session import materialize_parquet

BITS_PER_PASS = 4
PAIR_BATCH_SIZE = 1 << 17


def find_hamming_edges(
    values: DataFrame, max_distance: int, rows_per_task: int = 50_000
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance`` bits.

    ``values`` must have distinct ``node`` and ``bits`` values, both 64-bit integers. Each edge's
    ``source`` and ``target`` are connected by a path of matching pairs. Each task receives about
    ``rows_per_task`` rows, regardless of data skew.
    """
    if not 0 <= max_distance < 64 or rows_per_task < 2:
        raise ValueError(
            "The distance must be from 0 to 63, and a task must hold two values"
        )
    spark = values.sparkSession
    add_package_to_worker_path(spark)
    block_offsets = [
        64 * block // (max_distance + 1) for block in range(max_distance + 2)
    ]
    budgets = _distance_budgets(block_offsets)
    frontier = values.selectExpr("node", _initial_frontier_sql(block_offsets))
    ready_dfs, total_rows = [], 0
    while True:
        frontier = frontier.withColumn("pair", expr(_PAIR_KEY_SQL))
        pair_counts = materialize_parquet(frontier.groupBy("pair").count())
        num_rows, max_count = pair_counts.selectExpr("sum(count)", "max(count)").first()
        total_rows += num_rows or 0
        if (max_count or 0) <= rows_per_task:
            break
        hot_keys = pair_counts.filter(f"count > {rows_per_task:d}").select("pair")
        hot_keys = broadcast(hot_keys) if fits_broadcast(hot_keys) else hot_keys
        ready_dfs.append(null_safe_join(frontier, hot_keys, ["pair"], "anti"))
        frontier = materialize_parquet(
            _expand_frontier(
                null_safe_join(frontier, hot_keys, ["pair"], "semi"), budgets
            )
        )
    num_tasks = max(
        total_rows // rows_per_task, 4 * spark.sparkContext.defaultParallelism
    )
    return (
        reduce(DataFrame.union, ready_dfs, frontier)
        .withColumn("task", pmod("pair", lit(num_tasks)))
        .groupBy("task")
        .applyInArrow(
            lambda table: _traverse_subtries(table, budgets),
            "source BIGINT, target BIGINT",
        )
    )


# A frontier row assigns a value to a pair of trie nodes: its own prefix at ``depth``, and that
# prefix XOR ``flips``.
_PREFIX_SQL = "shiftrightunsigned(bits, 64 - depth)"
_PAIR_KEY_SQL = (
    f"xxhash64(turn, depth, flips, least({_PREFIX_SQL}, {_PREFIX_SQL} ^ flips))"
)


def _distance_budgets(block_offsets: list[int]) -> np.ndarray:
    """Return the maximum allowed distance for each rotation and prefix length from 0 to 64."""
    widths = np.diff(block_offsets)
    blocks = range(len(block_offsets) - 1)
    return np.array(
        [[0, *np.repeat(blocks, np.roll(widths, -rotation))] for rotation in blocks]
    )


def _initial_frontier_sql(block_offsets: list[int]) -> str:
    """Build SQL that rotates each value to start at each block, which must match exactly."""
    rotations_sql = ", ".join(
        f"{rotation}, shiftleft(bits, {start}) | shiftrightunsigned(bits, {-start % 64}), "
        f"{end - start}, 0L"
        for rotation, (start, end) in enumerate(zip(block_offsets, block_offsets[1:]))
    )
    return f"stack({len(block_offsets) - 1}, {rotations_sql}) AS (turn, bits, depth, flips)"


def _expand_frontier(frontier: DataFrame, budgets: np.ndarray) -> DataFrame:
    """Replace each node pair with its descendant pairs that are within the distance budget."""
    budget = lit(budgets.tolist())[col("turn")][col("depth")]
    step_sql = f"least({BITS_PER_PASS}, 64 - depth)"
    descendants = frontier.selectExpr(
        "node",
        "turn",
        "bits",
        f"depth + {step_sql} AS depth",
        f"{step_sql} AS step",
        "flips AS above",
    )
    prefixes = descendants.selectExpr(
        "turn", "depth", f"{_PREFIX_SQL} AS partner"
    ).distinct()
    candidate_pairs = (
        descendants.selectExpr(
            "*", "explode(sequence(0L, shiftleft(1L, step) - 1)) AS below"
        )
        .withColumn("flips", expr("shiftleft(above, step) | below"))
        .filter(bit_count("flips") <= budget)
        .withColumn("partner", expr(f"{_PREFIX_SQL} ^ flips"))
    )
    matched_pairs = null_safe_join(candidate_pairs, prefixes, prefixes.columns, "semi")
    return matched_pairs.select("node", "turn", "bits", "depth", "flips")


def _traverse_subtries(frontier: pa.Table, budgets: np.ndarray) -> pa.Table:
    """Traverse the subtries under a task's node pairs and return the resulting edges."""
    columns = ("node", "turn", "bits", "depth", "flips")
    node, rotation, bits, depth, xor_mask = (
        frontier[name].to_numpy() for name in columns
    )
    bits = bits.view(np.uint64)
    xor_mask = xor_mask.view(np.uint64)
    prefix = bits >> (64 - depth).astype(np.uint64)
    pair_keys = [np.minimum(prefix, prefix ^ xor_mask), xor_mask, depth, rotation]
    order = np.lexsort([bits, *pair_keys])
    is_pair_start = np.r_[
        True, np.any([np.diff(key[order]) != 0 for key in pair_keys], axis=0)
    ]
    roots = np.flatnonzero(is_pair_start | np.r_[True, np.diff(prefix[order]) != 0])
    self_paired = np.flatnonzero(xor_mask[order][roots] == 0)
    right_roots = np.flatnonzero(~is_pair_start[roots])
    vertex_ids, vertex_indices = np.unique(node[order], return_inverse=True)
    forest = TrieForest(bits[order], roots)
    pairs = np.array(
        [np.r_[self_paired, right_roots - 1], np.r_[self_paired, right_roots]]
    )
    components = forest.connect(pairs, budgets, rotation[order], vertex_indices)
    sources = np.flatnonzero(components != np.arange(len(vertex_ids)))
    return pa.table(
        {"source": vertex_ids[sources], "target": vertex_ids[components[sources]]}
    )


class TrieForest:
    """Path-compressed binary tries over runs of sorted, distinct values that begin at ``roots``.

    Node ``n`` covers the values from ``first[n]`` to ``last[n]``, which share a prefix of
    ``depth[n]`` bits, and has the children ``child[n]`` and ``child[n] + 1``. Roots come first.
    """

    def __init__(self, values: np.ndarray, roots: np.ndarray):
        diff_bits = values[1:] ^ values[:-1]
        for shift in (1, 2, 4, 8, 16, 32):
            diff_bits |= diff_bits >> np.uint64(shift)
        prefix_lengths = 64 - np.bitwise_count(diff_bits).astype(np.int64)
        first = roots
        last = np.r_[roots[1:], len(values)] - 1
        levels = []
        num_nodes = 0
        while len(first):
            num_nodes += len(first)
            is_internal = last > first
            depth = np.full(len(first), 64)
            levels.append(
                (first, last, depth, num_nodes + 2 * np.cumsum(is_internal) - 2)
            )
            first = first[is_internal]
            last = last[is_internal]
            positions = concat_ranges(first, last - first)
            split_keys = np.minimum.reduceat(
                prefix_lengths[positions] << 32 | positions,
                lengths_to_offsets(last - first)[:-1],
            )
            depth[is_internal], splits = split_keys >> 32, split_keys & 0xFFFFFFFF
            first = np.c_[first, splits + 1].ravel()
            last = np.c_[splits, last].ravel()
        self.first, self.last, self.depth, self.child = map(
            np.concatenate, zip(*levels)
        )
        self.path = values[self.first]

    def connect(
        self,
        pairs: np.ndarray,
        budgets: np.ndarray,
        rotations: np.ndarray,
        vertex_indices: np.ndarray,
    ) -> np.ndarray:
        """Union matching leaves under ``pairs`` and label each vertex with its component's minimum.

        The traversal is depth-first, in bounded batches. It skips node pairs whose leaves are all
        in one component already, which avoids quadratic cost on dense clusters.
        """
        components = np.arange(vertex_indices.max() + 1)
        stack = [pairs]
        rotations = rotations[self.first]
        subtree_labels = self._sole_groups(vertex_indices)
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > PAIR_BATCH_SIZE:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            depth = np.minimum(self.depth[a], self.depth[b])
            diff_bits = (self.path[a] ^ self.path[b]) >> (64 - depth).astype(np.uint64)
            is_candidate = np.bitwise_count(diff_bits) <= budgets[rotations[a], depth]
            is_candidate &= (subtree_labels[a] != subtree_labels[b]) | (
                subtree_labels[a] < 0
            )
            if (is_match := is_candidate & (depth == 64)).any():
                components = _union_components(
                    components, *vertex_indices[self.first[pairs[:, is_match]]]
                )
                subtree_labels = self._sole_groups(components[vertex_indices])
            if (is_candidate := is_candidate & ~is_match).any():
                stack.append(self._children(a[is_candidate], b[is_candidate]))
        return components

    def _children(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Split the shallower node of each pair. A node paired with itself gives three pairs."""
        left_child, a, b = self.child[a[a == b]], a[a != b], b[a != b]
        deeper = np.where(self.depth[a] > self.depth[b], a, b)
        split_child = self.child[a + b - deeper]
        cross_pairs = [np.c_[split_child, split_child + 1].ravel(), deeper.repeat(2)]
        return np.hstack(
            [
                cross_pairs,
                [left_child, left_child + 1],
                [left_child, left_child],
                [left_child + 1, left_child + 1],
            ]
        )

    def _sole_groups(self, labels: np.ndarray) -> np.ndarray:
        """Return the component label shared by all leaves under each node, or -1 if they differ."""
        changes = lengths_to_offsets(labels[1:] != labels[:-1])
        return np.where(
            changes[self.first] == changes[self.last], labels[self.first], -1
        )


def _union_components(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``a[i]`` with ``b[i]`` and label each vertex with its component's minimum."""
    while (is_disjoint := parents[a] != parents[b]).any():
        a = parents[a[is_disjoint]]
        b = parents[b[is_disjoint]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
    return parents
