"""A factorisation machine for text quality classification (Rendle, 2010).

Every feature has a weight and a short vector of latent factors, and each pair of features interacts
through the dot product of their vectors. The sum over all pairs equals half the difference between
the square of the sum and the sum of the squares, so scoring time is linear in text length.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, col, lit, pmod, rint
from pyspark.sql.types import NumericType

from creaseline.llm.arrays import row_sums, sigmoid, window_hashes
from creaseline.llm.frames import utf8_bytes
from creaseline.llm.tasks import SLICE_BYTES, slice_by_bytes, with_computed_columns
from creaseline.llm.training import (
    Adagrad,
    SampleBounds,
    SparseRows,
    balanced_batches,
    collect_labelled_sample,
)
from creaseline.llm.words import TokenizedTexts

NUM_WORD_FEATURES = 1 << 16
NUM_METADATA_FEATURES = 1 << 10
# Character classes whose relative frequency in a text is used as a feature.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#*$%&|<>",
    "!?",
    ".,;:",
    "\n",
)
NUM_STRUCTURE_FEATURES = len(CHARACTER_CLASSES) + 6
NUM_FEATURES = NUM_WORD_FEATURES + NUM_METADATA_FEATURES + NUM_STRUCTURE_FEATURES
WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """``parameters`` has one row per feature: its linear weight followed by its latent factors."""

    parameters: np.ndarray
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 4,
    steps: int = 600,
    sample: SampleBounds = SampleBounds(),
) -> QualityModel:
    """Fit a model predicting ``labels.quality`` from words, text structure and ``metadata`` columns.

    Training uses a bounded ``sample`` and weights both classes equally. Null and conflicting
    labels are ignored. With no labelled examples, the model scores everything 0.5.
    """
    metadata_col = _metadata_features(docs, metadata).alias("facts")
    examples = collect_labelled_sample(docs, labels, "quality", sample, metadata_col)
    parameters = np.zeros((NUM_FEATURES, 1 + rank), np.float32)
    if examples.num_rows:
        feature_batches = [
            features(
                examples["text"][batch].to_pylist(),
                examples["facts"][batch].to_pylist(),
            )
            for batch in slice_by_bytes(examples["text"], SLICE_BYTES)
        ]
        _train(
            parameters,
            SparseRows.stacked(feature_batches),
            examples["label"].to_numpy(),
            steps,
        )
    return QualityModel(parameters, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column from 0 (low quality) to 1 (high quality), without a shuffle.

    Rows are scored independently on their full text, including duplicates and null ids. Null text
    is treated as empty, and null metadata as an ordinary value. An existing ``score`` column is
    replaced. Empty input gives empty output.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(model.parameters)

    def score_batch(
        texts: list[bytes], metadata_hashes: list[list[int]]
    ) -> list[np.ndarray]:
        return [
            sigmoid(
                log_odds(features(texts, metadata_hashes), broadcast_params.value)[0]
            )
        ]

    metadata_col = _metadata_features(docs, model.metadata)
    return with_computed_columns(
        docs, "score DOUBLE", score_batch, utf8_bytes(), metadata_col
    )


def log_odds(rows: SparseRows, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log odds and the weighted sum of its features' latent factors."""
    sums = rows.times(parameters)
    linear, factors = sums[:, 0], sums[:, 1:]
    squared_norms = np.einsum("ij,ij->i", parameters[:, 1:], parameters[:, 1:])
    sum_of_squares = rows.squared().times(squared_norms[:, None])[:, 0]
    return linear + 0.5 * ((factors**2).sum(axis=1) - sum_of_squares), factors


def features(texts: list[bytes], metadata_hashes: list[list[int]]) -> SparseRows:
    """Build one feature row per text: L2-normalised hashed words, metadata and structure."""
    words = TokenizedTexts([text.lower() for text in texts])
    hashes = words.hashes()
    bag_of_words = SparseRows.shares(
        words.text_of, hashes % np.uint64(NUM_WORD_FEATURES), len(texts)
    )
    metadata_indices = NUM_WORD_FEATURES + np.array(metadata_hashes, np.int32)
    structure_indices = np.tile(
        np.arange(NUM_FEATURES - NUM_STRUCTURE_FEATURES, NUM_FEATURES), (len(texts), 1)
    )
    columns = np.hstack([metadata_indices, structure_indices])
    values = np.hstack(
        [
            np.ones(metadata_indices.shape),
            _structure_features(texts, words, hashes, bag_of_words),
        ]
    )
    insert_positions = np.repeat(bag_of_words.bounds[1:], columns.shape[1])
    return SparseRows(
        bag_of_words.bounds + columns.shape[1] * np.arange(len(texts) + 1),
        np.insert(bag_of_words.columns, insert_positions, columns.ravel()),
        np.insert(np.sqrt(bag_of_words.values), insert_positions, values.ravel()),
    )


def _structure_features(
    texts: list[bytes],
    words: TokenizedTexts,
    hashes: np.ndarray,
    bag_of_words: SparseRows,
) -> np.ndarray:
    """Return a bias term and text statistics in [0, 1], square-rooted to spread out small values."""
    text_lengths = np.array([len(text) for text in texts])
    char_class_counts = [
        text_lengths - [len(text.translate(None, char_class)) for text in texts]
        for char_class in map(str.encode, CHARACTER_CLASSES)
    ]
    bigram_starts = words.window_starts(2)
    trigram_starts = words.window_starts(3)
    equals_next_word = np.zeros(len(words), np.int64)
    equals_next_word[bigram_starts] = hashes[bigram_starts] == hashes[bigram_starts + 1]
    trigram_hashes = window_hashes(hashes, 3)[trigram_starts] >> np.uint64(33)
    num_distinct_trigrams = SparseRows.shares(
        words.text_of[trigram_starts], trigram_hashes, len(texts)
    ).lengths
    repetition_counts = [
        words.counts - bag_of_words.lengths,
        row_sums(equals_next_word, words.bounds),
        np.maximum(words.counts - 2, 0) - num_distinct_trigrams,
    ]
    statistics = [
        np.ones(len(texts)),
        1 / (1 + words.counts),
        *(np.array([*char_class_counts, words.counts]) / np.maximum(text_lengths, 1)),
        *(np.array(repetition_counts) / np.maximum(words.counts, 1)),
    ]
    return np.sqrt(np.stack(statistics, axis=1))


def _metadata_features(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Return one hashed feature per column, bucketing numeric values by order of magnitude."""

    def hash_column(col_name: str) -> Column:
        value = col(col_name)
        if isinstance(docs.schema[col_name].dataType, NumericType):
            value = rint(asinh(value))
        return pmod(F.hash(lit(col_name), value), lit(NUM_METADATA_FEATURES))

    return array(*map(hash_column, metadata)).cast("array<int>")


def _train(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray, steps: int
) -> None:
    parameters[:, 1:] = np.random.default_rng(0).normal(
        0, 0.01, parameters[:, 1:].shape
    )
    # Hashed features are numerous and sparse, so use a lower learning rate to avoid overfitting.
    learning_rates = np.where(
        np.arange(NUM_FEATURES) < NUM_FEATURES - NUM_STRUCTURE_FEATURES, 0.03, 0.3
    )
    optimiser = Adagrad(parameters, learning_rates, damping=1e-5)
    for batch in balanced_batches(labels, steps, size=64):
        active_features, x = rows.take(batch).compacted()
        active_params = parameters[active_features]
        logits, factors = log_odds(x, active_params)
        errors = ((sigmoid(logits) - labels[batch]) / len(batch))[:, None]
        gradient = x.transposed_times(np.hstack([errors, errors * factors]))
        gradient[:, 1:] -= active_params[:, 1:] * x.squared().transposed_times(errors)
        optimiser.step(gradient + WEIGHT_DECAY * active_params, active_features)
