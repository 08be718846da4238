"""Shared classifier training utilities: bounded sampling, sparse matrices and an optimiser."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, length, xxhash64

from creaseline.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from creaseline.llm.frames import clean_binary_labels, utf8_bytes
from creaseline.operators.ranking import first_n_per_key
from creaseline.session import materialize_parquet


@dataclass(frozen=True)
class SampleBounds:
    """Per-label limits on the number of texts and total text bytes in a training sample."""

    texts: int = 4000
    bytes: int = 24 << 20


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    bounds: SampleBounds,
    *extra_cols: Column,
) -> pa.Table:
    """Collect a sample within ``bounds``: ``label``, the full ``text`` bytes and ``extra_cols``.

    Rows are sampled by id hash, so every run returns the same rows in the same order. Each id
    contributes at most one text. Texts over a tenth of the per-label byte limit are skipped.
    """
    labelled_ids = clean_binary_labels(labels, label_col).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    labelled_ids = labelled_ids.withColumn("draw", xxhash64("doc_id"))
    negatives, positives = (
        labelled_ids.filter(f"label = {n}").orderBy("draw").limit(bounds.texts)
        for n in (0, 1)
    )
    texts = docs.select("doc_id", utf8_bytes().alias("text"), *extra_cols)
    candidates = texts.join(broadcast(negatives.union(positives)), "doc_id")
    candidates = candidates.filter(length("text") <= bounds.bytes // 10)
    candidates = materialize_parquet(first_n_per_key(candidates, ["doc_id"], ["text"]))
    total_bytes, hash_cutoffs = [0, 0], [0, 0]
    for id_hash, label, size in sorted(
        candidates.select("draw", "label", length("text")).collect()
    ):
        total_bytes[label] += size
        if total_bytes[label] <= bounds.bytes:
            hash_cutoffs[label] = id_hash
    sample = candidates.filter("draw <= IF(label = 0, {}, {})".format(*hash_cutoffs))
    return sample.toArrow().sort_by("doc_id")


def balanced_batches(labels: np.ndarray, steps: int, size: int) -> Iterator[np.ndarray]:
    """Yield row indices for ``steps`` batches, sampling equally from each label present."""
    rng = np.random.default_rng(0)
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    for _ in range(steps if class_indices else 0):
        yield np.concatenate(
            [rng.choice(rows, size // len(class_indices)) for rows in class_indices]
        )


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix in which row ``r`` starts at ``bounds[r]`` in ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def shares(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int
    ) -> "SparseRows":
        """Build a row-normalised frequency matrix from (row, column) observations."""
        packed_coords, counts = np.unique(
            rows << 32 | columns.astype(np.int64), return_counts=True
        )
        row_totals = np.bincount(rows, minlength=num_rows)
        return cls(
            np.searchsorted(packed_coords, np.arange(num_rows + 1) << 32),
            packed_coords.astype(np.int32),
            (counts / row_totals[packed_coords >> 32]).astype(np.float32),
        )

    @classmethod
    def stacked(cls, matrices: list["SparseRows"]) -> "SparseRows":
        """Stack matrices vertically."""
        return cls(
            lengths_to_offsets(np.concatenate([matrix.lengths for matrix in matrices])),
            np.concatenate([matrix.columns for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of stored entries in each row."""
        return np.diff(self.bounds)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[indices], self.values[indices]
        )

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return a copy with the columns not selected by ``column_mask`` zeroed out."""
        indices = np.flatnonzero(column_mask[self.columns])
        offsets = np.searchsorted(indices, self.bounds)
        return SparseRows(offsets, self.columns[indices], self.values[indices])

    def compacted(self) -> tuple[np.ndarray, "SparseRows"]:
        """Return the indices of non-empty columns and the matrix reindexed to those columns."""
        in_use = np.bincount(self.columns) > 0
        reindexed = (np.cumsum(in_use) - 1)[self.columns]
        return np.flatnonzero(in_use), SparseRows(self.bounds, reindexed, self.values)

    def squared(self) -> "SparseRows":
        """Return the element-wise square."""
        return SparseRows(self.bounds, self.columns, self.values**2)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with few columns."""
        sums = [
            row_sums(vector[self.columns] * self.values, self.bounds)
            for vector in dense.T
        ]
        return np.stack(sums, axis=1)

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a narrow dense matrix, up to the last non-empty column."""
        lengths = self.lengths
        sums = [
            np.bincount(self.columns, vector.repeat(lengths) * self.values)
            for vector in dense.T
        ]
        return np.stack(sums, axis=1).astype(np.float32)


class Adagrad:
    """Row-wise Adagrad: each row's learning rate decays as its squared gradients accumulate."""

    def __init__(
        self,
        params: np.ndarray,
        learning_rates: float | np.ndarray,
        damping: float = 1e-12,
    ):
        self._table = params
        self._rates = np.broadcast_to(np.float32(learning_rates), len(params))
        self._squares = np.full(len(params), damping, np.float32)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one in-place gradient descent update to ``rows``, which must be distinct."""
        self._squares[rows] += (
            np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
        )
        self._table[rows] -= (
            gradient * (self._rates[rows] / np.sqrt(self._squares[rows]))[:, None]
        )
