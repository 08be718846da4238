"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word vector is the mean of the word's hashed character n-gram embeddings, a text vector is the
mean of its word vectors, and a linear softmax layer predicts the label. An unseen misspelling
shares most of its n-grams with the original word, so the two get similar vectors.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creaseline.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, concat_ranges
from creaseline.llm.frames import utf8_bytes
from creaseline.llm.tasks import slice_by_bytes, with_computed_columns
from creaseline.llm.training import (
    Adagrad,
    SampleBounds,
    SparseRows,
    balanced_batches,
    collect_labelled_sample,
)
from creaseline.llm.words import PUNCTUATION, TokenizedTexts

NGRAM_SIZES = (3, 4, 5, 6)
# Deviance at which an n-gram's association with the label is equally likely to be real or chance.
CHANCE_DEVIANCE = 15
# Cap each word's weight in a text's mean, so repeating a word that only slightly resembles a
# toxic one does not cause a false positive.
MAX_WORD_SHARE = 0.02
# Bytes of text per slice. Each distinct word's n-grams are computed once per slice.
SLICE_BYTES = 4 << 20

WordBags = tuple[SparseRows, pa.Array]


@dataclass(frozen=True)
class ToxicityModel:
    """One embedding per n-gram bucket, plus the softmax weights and bias for labels 0 and 1."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    buckets: int = 1 << 20,
    dimensions: int = 8,
    steps: int = 400,
    sample: SampleBounds = SampleBounds(),
) -> ToxicityModel:
    """Jointly train the embeddings and the softmax layer on ``labels.toxic``.

    Training uses a bounded ``sample`` and gives both labels equal weight. Null and conflicting
    labels are ignored. With no labelled examples, the model scores every text 0.5.
    """
    examples = collect_labelled_sample(docs, labels, "toxic", sample)
    model = ToxicityModel(
        np.zeros((buckets, dimensions), np.float32),
        np.random.default_rng(0).normal(0, 1, (dimensions, 2)).astype(np.float32),
        np.zeros((1, 2), np.float32),
    )
    if examples.num_rows:
        texts = examples["text"]
        bag_slices = [
            build_word_bags(texts[span].to_pylist())
            for span in slice_by_bytes(texts, SLICE_BYTES)
        ]
        _train(model, bag_slices, examples["label"].to_numpy(), steps)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with each row's probability of being toxic, without a shuffle.

    Each row is scored independently on its full text, including duplicates and rows with null
    ids. A null text or one with no words maps to the zero vector, so its score depends only on the
    bias. An existing ``score`` column is replaced, and empty input gives empty output.
    """
    # Averaging commutes with the linear layer, so executors need only two logits per bucket.
    bucket_logits = docs.sparkSession.sparkContext.broadcast(
        model.embeddings @ model.weights
    )
    bias = model.bias

    def score_batch(texts: list[bytes]) -> list[np.ndarray]:
        bags, vocabulary = build_word_bags(texts)
        word_ngrams = build_subword_matrix(vocabulary, len(bucket_logits.value))
        return [
            _softmax(bags.times(word_ngrams.times(bucket_logits.value)) + bias)[:, 1]
        ]

    return with_computed_columns(
        docs, "score DOUBLE", score_batch, utf8_bytes(), slice_bytes=SLICE_BYTES
    )


def build_word_bags(texts: list[bytes]) -> WordBags:
    """Return a text-by-word matrix of capped term frequencies and its lower-cased vocabulary."""
    tokens = TokenizedTexts(
        [text.decode(errors="replace").lower().encode() for text in texts], PUNCTUATION
    )
    encoded = tokens.spellings().dictionary_encode()
    bags = SparseRows.shares(tokens.text_of, encoded.indices.to_numpy(), len(texts))
    return (
        replace(bags, values=bags.values.clip(max=MAX_WORD_SHARE)),
        encoded.dictionary,
    )


def build_subword_matrix(vocabulary: pa.Array, buckets: int) -> SparseRows:
    """Build a word-by-bucket matrix that averages each word's n-grams, with boundary markers."""
    marked_words = b"".join(
        [b"<%b>" % word for word in vocabulary.to_numpy(zero_copy_only=False)]
    )
    code_points = np.frombuffer(
        marked_words.decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    starts = np.flatnonzero(code_points == ord("<"))
    lengths = np.diff(starts, append=len(code_points))
    counts = {size: np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES}
    totals = sum(counts.values())
    offsets = lengths_to_offsets(totals)
    columns = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1].copy()
    hashes = code_points
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = mix64(hashes[:-1] * GOLDEN_GAMMA + code_points[size - 1 :])
        if size in counts:
            ngram_hashes = hashes[concat_ranges(starts, counts[size])]
            columns[concat_ranges(write_offsets, counts[size])] = (
                ngram_hashes % np.uint64(buckets)
            )
            write_offsets += counts[size]
    return SparseRows(
        offsets, columns, np.repeat((1 / totals).astype(np.float32), totals)
    )


def _prune_ngrams(
    bag_slices: list[WordBags], ngram_mask: np.ndarray
) -> tuple[SparseRows, SparseRows]:
    """Return text-by-word and word-by-n-gram matrices for the selected n-grams and their words."""
    text_words, word_ngrams, word_offset = [], [], 0
    for bags, vocabulary in bag_slices:
        ngrams = build_subword_matrix(vocabulary, len(ngram_mask)).only(ngram_mask)
        word_ids, bags = bags.only(ngrams.lengths > 0).compacted()
        text_words.append(replace(bags, columns=bags.columns + word_offset))
        word_ngrams.append(ngrams.take(word_ids))
        word_offset += len(word_ids)
    return SparseRows.stacked(text_words), SparseRows.stacked(word_ngrams)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits.astype(np.float64) - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _train(
    model: ToxicityModel, bag_slices: list[WordBags], labels: np.ndarray, steps: int
) -> None:
    relevance = _ngram_relevance(bag_slices, labels, len(model.embeddings))
    text_words, word_ngrams = _prune_ngrams(bag_slices, relevance > 0)
    active_buckets, word_ngrams = word_ngrams.compacted()
    embeddings = model.embeddings[active_buckets]
    embedding_optimiser = Adagrad(embeddings, 10 * relevance[active_buckets])
    weight_optimiser = Adagrad(model.weights, 0.3)
    bias_optimiser = Adagrad(model.bias, 0.3)
    for batch in balanced_batches(labels, steps, size=128):
        word_ids, bags = text_words.take(batch).compacted()
        ngram_ids, ngrams = word_ngrams.take(word_ids).compacted()
        batch_embeddings = embeddings[ngram_ids]
        logits = bags.times(ngrams.times(batch_embeddings @ model.weights)) + model.bias
        logit_grads = (_softmax(logits) - np.eye(2)[labels[batch]]) / len(batch)
        ngram_grads = ngrams.transposed_times(bags.transposed_times(logit_grads))
        embedding_optimiser.step(ngram_grads @ model.weights.T, ngram_ids)
        weight_optimiser.step(batch_embeddings.T @ ngram_grads)
        bias_optimiser.step(logit_grads.sum(axis=0, keepdims=True))
    model.embeddings[active_buckets] = embeddings


def _ngram_relevance(
    bag_slices: list[WordBags], labels: np.ndarray, buckets: int
) -> np.ndarray:
    """Score each n-gram from 0 to 1 by the evidence that it is overrepresented in toxic texts.

    Toxicity often comes from a few words in a long text. Scaling each embedding's learning rate by
    this score stops the many irrelevant n-grams from overfitting the sample first. N-grams with
    negligible evidence stay at zero.
    """
    doc_freq = np.zeros((2, buckets), np.float32)
    label_iter = iter(labels)
    for bags, vocabulary in bag_slices:
        ngrams = build_subword_matrix(vocabulary, buckets)
        for word_ids, label in zip(
            np.split(bags.columns, bags.bounds[1:-1]), label_iter
        ):
            doc_freq[label][ngrams.take(word_ids).columns] += 1
    class_sizes = np.bincount(labels, minlength=2).astype(np.float32)
    candidates = np.flatnonzero(
        doc_freq[1] * class_sizes[0] > doc_freq[0] * class_sizes[1]
    )
    deviance = np.zeros(len(candidates))
    for observed in (
        doc_freq[:, candidates] + 1e-9,
        class_sizes[:, None] - doc_freq[:, candidates] + 1e-9,
    ):
        expected = np.outer(class_sizes / len(labels), observed.sum(axis=0))
        deviance += 2 * (observed * np.log(observed / expected)).sum(axis=0)
    evidence = (deviance / CHANCE_DEVIANCE) ** 4
    relevance = np.zeros(buckets, np.float32)
    relevance[candidates] = np.where(evidence > 0.02, evidence / (evidence + 1), 0)
    return relevance
