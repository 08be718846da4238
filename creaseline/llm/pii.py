"""PII detection and masking with weak supervision (Dawid and Skene, 1979; Ratner, 2016).

The corpus is unlabelled. Labelers vote on every candidate span, and expectation-maximisation uses
their agreement to estimate each labeler's reliability per PII kind. The inferred labels train a
final classifier, which also uses a span's shape and neighbouring words and so can decide cases
where the labelers abstain or disagree. Well-formed emails, IPv4 addresses, card numbers and
international phone numbers are the base kinds: they are always reported, and the classifier can
only add further spans.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, inline, isnull

from creaseline.functions.columns import sum_columns
from creaseline.llm.arrays import sigmoid
from creaseline.llm.frames import utf8_bytes
from creaseline.llm.pii_labelers import (
    CONTEXT_CHARACTERS,
    KINDS,
    LABELERS,
    LETTERS_PATTERN,
)
from creaseline.llm.tasks import with_computed_columns
from creaseline.llm.training import Adagrad
from creaseline.session import materialize_parquet

# Prior accuracy of each labeler, and the prior's strength as a pseudocount of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
FEATURE_NAMES = ("shape", "word before", "word after")
FEATURE_BUCKETS = 1 << 14
WEIGHT_DECAY = 0.01
THRESHOLD = 0.6
TRIGGERS = {kind.triggers for kind in KINDS}


class Candidate(NamedTuple):
    """A candidate span with its ``KINDS`` index, votes and hashed features (``FEATURE_NAMES``)."""

    kind: int
    start: int
    end: int
    votes: list[int]
    traits: list[int]


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's reliability per PII kind, and the weights of the final classifier."""

    reliabilities: np.ndarray
    vote_weight: float
    trait_weights: np.ndarray

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return ``(kind, start, end, is_base)`` for each PII span in ``text``."""
        candidate_spans = list(candidates(text))
        if not candidate_spans:
            return []
        kinds, _, _, votes, features = map(np.array, zip(*candidate_spans))
        vote_logits = self.vote_weight * _log_odds(self.reliabilities, kinds, votes)
        probabilities = sigmoid(vote_logits + self.trait_weights[features].sum(axis=1))
        spans = []
        in_base_span = np.zeros(len(text), bool)
        for (kind_index, start, end, (regex_vote, *_), _), probability in zip(
            candidate_spans, probabilities
        ):
            kind = KINDS[kind_index]
            if kind.is_base and regex_vote > 0:
                in_base_span[start:end] = True
            elif (
                kind.is_base or probability < THRESHOLD or in_base_span[start:end].all()
            ):
                continue
            spans.append((kind.name, start, end, kind.is_base))
        return spans


def fit_span_model(docs: DataFrame, max_examples: int = 100_000) -> SpanModel:
    """Fit a model from the votes on all candidate spans, aggregated to counts in Spark.

    Reliabilities use every vote. The classifier is fitted on the ``max_examples`` most common
    combinations of votes and features. With no candidates, the model is a plain weighted vote.
    """
    schema = """found ARRAY<STRUCT<
        kind INT, start INT, end INT, votes ARRAY<INT>, traits ARRAY<INT>>>"""

    def find_candidates(texts: list[bytes]) -> list[list]:
        return [[list(candidates(text.decode(errors="replace"))) for text in texts]]

    candidate_spans = with_computed_columns(
        docs.select("text"), schema, find_candidates, utf8_bytes()
    ).select(inline("found"))
    counts = materialize_parquet(
        candidate_spans.groupBy("kind", "votes", "traits").count()
    )
    vote_counts = counts.groupBy("kind", "votes").agg(*sum_columns("count")).toArrow()
    reliabilities = estimate_reliabilities(*_vote_counts_to_arrays(vote_counts))
    examples = counts.orderBy(desc("count"), "traits", "kind", "votes").limit(
        max_examples
    )
    return _fit_classifier(reliabilities, examples.toArrow())


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` array of ``(kind, start, end, is_base)``, ordered by kind and then start.

    Offsets are in code points, end exclusive. Spans may overlap unless they share a base kind.
    Null text has no spans. Rows are processed independently, including duplicates and null ids.
    An existing ``spans`` column is replaced. Empty input gives empty output.
    """
    schema = "spans ARRAY<STRUCT<kind STRING, start INT, end INT, is_base BOOLEAN>>"

    def find_spans(texts: list[bytes]) -> list[list]:
        return [[model.spans(text.decode(errors="replace")) for text in texts]]

    return with_computed_columns(docs, schema, find_spans, utf8_bytes())


def mask_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder that uses the first span's kind. Null text stays
    null, and all rows and other columns are preserved.
    """

    def mask_batch(texts: list[bytes], null_flags: list[bool]) -> list[list]:
        decoded = (text.decode(errors="replace") for text in texts)
        masked = (_mask_spans(text, model.spans(text)) for text in decoded)
        return [
            [None if is_null else text for text, is_null in zip(masked, null_flags)]
        ]

    return with_computed_columns(
        docs, "text STRING", mask_batch, utf8_bytes(), isnull("text")
    )


def candidates(text: str) -> Iterator[Candidate]:
    """Yield every candidate span in ``text``, ordered by kind and then start."""
    matched_triggers = {
        triggers
        for triggers in TRIGGERS
        if any(trigger in text for trigger in triggers)
    }
    for kind_index, kind in enumerate(KINDS):
        for start, end in (
            kind.candidates(text) if kind.triggers in matched_triggers else ()
        ):
            span = text[start:end]
            before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
            features = (
                re.sub("[0-9]+", "0", LETTERS_PATTERN.sub("a", span)),
                LETTERS_PATTERN.findall(before)[-1:],
                LETTERS_PATTERN.findall(text, end, end + CONTEXT_CHARACTERS)[:1],
            )
            feature_keys = (
                f"{kind.name} {name} {value}".lower()
                for name, value in zip(FEATURE_NAMES, features)
            )
            hashed_features = [
                zlib.crc32(key.encode()) % FEATURE_BUCKETS for key in feature_keys
            ]
            yield Candidate(
                kind_index, start, end, kind.votes(span, before), hashed_features
            )


def estimate_reliabilities(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Estimate each labeler's accuracy per PII kind from the counts of each vote combination.

    Assumes that labelers make independent errors and perform no worse than chance.
    """
    reliabilities = np.full((len(KINDS), len(LABELERS)), PRIOR_RELIABILITY)
    weights = (kinds == np.arange(len(KINDS))[:, None]) * counts
    for _ in range(iterations):
        pii_probability = sigmoid(_log_odds(reliabilities, kinds, votes))[:, None]
        correct_votes = weights @ (
            (votes > 0) * pii_probability + (votes < 0) * (1 - pii_probability)
        )
        total_votes = weights @ np.abs(votes)
        reliabilities = (correct_votes + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            total_votes + PRIOR_VOTES
        )
        reliabilities = reliabilities.clip(0.5, 0.999)
    return reliabilities


def _log_odds(
    reliabilities: np.ndarray, kinds: np.ndarray, votes: np.ndarray
) -> np.ndarray:
    return (votes * np.log(reliabilities / (1 - reliabilities))[kinds]).sum(axis=1)


def _to_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.array(column.to_pylist(), np.int64).reshape(-1, width)


def _vote_counts_to_arrays(
    counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    votes = _to_matrix(counts["votes"], len(LABELERS))
    return counts["kind"].to_numpy(), votes, counts["count"].to_numpy()


def _fit_classifier(
    reliabilities: np.ndarray, examples: pa.Table, steps: int = 200
) -> SpanModel:
    """Fit a logistic regression on the inferred labels, weighted by their confidence."""
    kinds, votes, counts = _vote_counts_to_arrays(examples)
    vote_logits = _log_odds(reliabilities, kinds, votes)
    features = _to_matrix(examples["traits"], len(FEATURE_NAMES))
    sample_weights = np.log1p(counts) * np.abs(2 * sigmoid(vote_logits) - 1)
    sample_weights /= sample_weights.sum() + PRIOR_VOTES
    # The last weight is the vote logit coefficient, stored as an offset from 1.
    weights = np.zeros(FEATURE_BUCKETS + 1)
    optimiser = Adagrad(weights[:, None], 0.5, damping=1e-4)
    for _ in range(steps):
        logits = (1 + weights[-1]) * vote_logits + weights[features].sum(axis=1)
        errors = sample_weights * (sigmoid(logits) - (vote_logits > 0))
        feature_gradient = np.bincount(
            features.ravel(), errors.repeat(len(FEATURE_NAMES)), FEATURE_BUCKETS
        )
        optimiser.step(
            (np.r_[feature_gradient, errors @ vote_logits] + WEIGHT_DECAY * weights)[
                :, None
            ]
        )
    return SpanModel(reliabilities, 1 + weights[-1], weights[:-1])


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
