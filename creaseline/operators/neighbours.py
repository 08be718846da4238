"""Exact k-nearest-neighbour search for low-dimensional data.

The space is partitioned into cells with roughly equal point counts. A point's neighbours within
its own cell give an upper bound on the distance to its true neighbours, so it is replicated only
to cells within that radius. Oversized cells are split again, each in its own task, so the final
cell size does not depend on the total number of points.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from creaseline.operators.joins import null_safe_join
from creaseline.operators.ranking import first_n_per_key
from creaseline.session import materialize_checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task fits one cell's splits on about SAMPLE_PER_CELL * 2 ** DEPTH_PER_PASS sampled points.
SAMPLE_PER_CELL = 32
DEPTH_PER_PASS = 14
POINTS_PER_TASK = 200_000
DISTANCE_BATCH_SIZE = 2_000_000
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cells:
    """A balanced k-d tree in heap layout: node n has children 2n and 2n + 1.

    The axes are randomly rotated, which preserves distances and lets a split separate points that
    tie on a coordinate.
    """

    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> "Cells":
        rotation = _random_rotation(sample.shape[1])
        depth = min(depth, len(sample).bit_length() - 1)
        axes = np.zeros(2**depth, int)
        thresholds = np.zeros(2**depth)
        points_by_node = {1: sample @ rotation}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            axes[node] = points.var(axis=0).argmax()
            points = points[points[:, axes[node]].argsort()]
            mid = len(points) // 2
            thresholds[node] = points[mid - 1 : mid + 1, axes[node]].mean()
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[:mid],
                points[mid:],
            )
        return cls(rotation, axes, thresholds)

    def within(
        self, points: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with the cells within radius ``reach`` (0 gives its own cell)."""
        rotated = points @ self.rotation
        index = np.arange(len(points))
        node = np.ones(len(points), int)
        for _ in range(len(self.cuts).bit_length() - 1):
            offset = rotated[index, self.axes[node]] - self.cuts[node]
            go_left = offset < reach[index]
            go_right = offset >= -reach[index]
            index = np.concatenate([index[go_left], index[go_right]])
            node = np.concatenate([2 * node[go_left], 2 * node[go_right] + 1])
        return index, node


@dataclass(frozen=True)
class Cutting:
    """One partitioning pass. ``trees`` holds the ``axes`` and ``cuts`` per ``cell`` and ``lane``.

    Points are salted by ``lane`` during routing, so no single task holds all of a large cell.
    """

    trees: DataFrame
    depth: int
    lanes: int

    @classmethod
    def fit(
        cls, points: DataFrame, features: list[str], size: float, depth: int
    ) -> "Cutting":
        """Fit trees that split each cell of about ``size`` points into ``2 ** depth`` subcells."""

        def fit_cell(sample: pd.DataFrame) -> pd.DataFrame:
            tree = Cells.fit(sample[features].to_numpy(float), depth)
            return pd.DataFrame(
                {"cell": sample.cell[:1], "axes": [tree.axes], "cuts": [tree.cuts]}
            )

        sample = points.sample(
            min(1.0, SAMPLE_PER_CELL * 2**depth / size), seed=0
        ).groupBy("cell")
        trees = sample.applyInPandas(
            fit_cell, "cell LONG, axes ARRAY<LONG>, cuts ARRAY<DOUBLE>"
        )
        num_salts = math.ceil(size / POINTS_PER_TASK)
        trees = materialize_checkpoint(trees).selectExpr(
            "*", f"explode(sequence(0L, {num_salts - 1})) AS lane"
        )
        return cls(trees, depth, num_salts)

    def send(self, points: DataFrame, features: list[str]) -> DataFrame:
        """Route each point to every subcell of its ``cell`` within its search radius, ``reach``."""
        depth = self.depth

        def assign_subcells(
            points_pdf: pd.DataFrame, tree_pdf: pd.DataFrame
        ) -> pd.DataFrame:
            axes, thresholds = (
                tree_pdf[column][0] if len(tree_pdf) else np.zeros(1)
                for column in ("axes", "cuts")
            )
            cells = Cells(_random_rotation(len(features)), axes, thresholds)
            index, leaf = cells.within(
                points_pdf[features].to_numpy(float), points_pdf.reach.to_numpy(float)
            )
            routed = points_pdf.iloc[index]
            return routed.assign(
                cell=routed.cell * 2**depth + leaf - len(thresholds)
            ).drop(columns="lane")

        salted = points.withColumn("lane", pmod(xxhash64("name"), lit(self.lanes)))
        cogrouped = salted.groupBy("cell", "lane").cogroup(
            self.trees.groupBy("cell", "lane")
        )
        return cogrouped.applyInPandas(assign_subcells, points.schema)


def nearest_neighbours(
    rows: DataFrame,
    name: str,
    features: Sequence[str],
    count: int,
    cell_rows: int = 512,
) -> DataFrame:
    """Find each row's ``count`` nearest neighbours, as ``neighbour``, ``distance`` and ``rank``.

    The ``name`` column must hold unique strings. Distances are Euclidean.
    """
    points = materialize_checkpoint(rows.select(col(name).alias("name"), *features))
    # Keep at most count + 1 points per location; the remaining duplicates use them as neighbours.
    representatives = materialize_checkpoint(
        first_n_per_key(points, features, ["name"], count + 1)
    )
    duplicate_pairs = null_safe_join(
        points.join(representatives, "name", "anti"),
        representatives.withColumnRenamed("name", "neighbour"),
        features,
    )
    candidates = _search_candidate_cells(
        representatives, list(features), count, cell_rows
    ).union(duplicate_pairs.selectExpr("name", "neighbour", "0D"))
    rank = row_number().over(
        Window.partitionBy("name").orderBy("distance", "neighbour")
    )
    nearest = candidates.withColumn("rank", rank).where(f"rank <= {count:d}")
    return nearest.withColumnRenamed("name", name)


def _search_candidate_cells(
    points: DataFrame, features: list[str], count: int, cell_rows: int
) -> DataFrame:
    """Return each point's nearest candidates from every cell that could hold a true neighbour."""
    size, split_passes = points.count(), []
    cell_points = points.selectExpr("*", "0L AS cell", "0D AS reach")
    while size > cell_rows:
        depth = min(DEPTH_PER_PASS, math.ceil(math.log2(size / cell_rows)))
        split_passes.append(Cutting.fit(cell_points, features, size, depth))
        cell_points = materialize_checkpoint(
            split_passes[-1].send(cell_points, features)
        )
        size = size / 2**depth

    def compute_search_radius(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        vectors = cell_pdf[features].to_numpy(float)
        reach = (
            _brute_force_knn(vectors, vectors, count + 1)[1].max(axis=1)
            + ROUNDING_TOLERANCE
        )
        return cell_pdf.assign(cell=0, reach=reach if len(cell_pdf) > count else np.inf)

    def search_cell(queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        if queries_pdf.empty or cell_pdf.empty:
            return pd.DataFrame()
        index, distance = _brute_force_knn(
            queries_pdf[features].to_numpy(float),
            cell_pdf[features].to_numpy(float),
            count + 1,
        )
        return pd.DataFrame(
            {
                "name": queries_pdf["name"].to_numpy().repeat(index.shape[1]),
                "neighbour": cell_pdf["name"].to_numpy()[index.ravel()],
                "distance": distance.ravel(),
            }
        )

    queries = cell_points.groupBy("cell").applyInPandas(
        compute_search_radius, cell_points.schema
    )
    for split_pass in split_passes:
        queries = split_pass.send(queries, features)
    candidates = (
        queries.groupBy("cell")
        .cogroup(cell_points.groupBy("cell"))
        .applyInPandas(search_cell, "name STRING, neighbour STRING, distance DOUBLE")
    )
    return candidates.where("name != neighbour")


def _random_rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(0).normal(size=(dimensions, dimensions)))[
        0
    ]


def _brute_force_knn(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``count`` nearest candidates, unsorted."""
    count = min(count, len(candidates))
    indices, distances = [], []
    for chunk in np.array_split(
        queries, math.ceil(len(queries) * len(candidates) / DISTANCE_BATCH_SIZE)
    ):
        squared_distances = sum(
            np.subtract.outer(x, y) ** 2 for x, y in zip(chunk.T, candidates.T)
        )
        indices.append(squared_distances.argpartition(count - 1, axis=1)[:, :count])
        distances.append(
            np.sqrt(np.take_along_axis(squared_distances, indices[-1], axis=1))
        )
    return np.concatenate(indices), np.concatenate(distances)
