"""Tests for the quality and toxicity classifiers on held-out data and edge cases."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from creaseline.llm import queries
from creaseline.llm.corpus import Corpus
from creaseline.llm.quality_model import (
    NUM_FEATURES,
    features,
    fit_quality_model,
    log_odds,
    score_quality,
)
from creaseline.llm.toxicity import fit_toxicity_model, score_toxicity
from creaseline.llm.training import SampleBounds, collect_labelled_sample
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, prose, add_conflicting_columns

LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"
MODELS = [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)]


@pytest.mark.parametrize(
    ("query", "label", "least_recalls"),
    [
        (queries.quality_scores, "quality", (0.97, 0.99)),
        (queries.toxicity_scores, "toxic", (0.99, 0.88)),
    ],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, large_dir, query, label, least_recalls
):
    scored = (
        query(spark, large_dir)
        .join(Corpus(spark, large_dir).labels, "doc_id")
        .toPandas()
    )
    assert scored.score.between(0, 1).all()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    for class_id, min_recall in enumerate(least_recalls):
        assert (
            held_out[held_out[label] == class_id].predicted == class_id
        ).mean() >= min_recall


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_ignore_held_out_labels_language_and_source(
    spark, sample, tmp_path, query
):
    flipped_labels = {
        name: expr(f"IF({queries.IS_HELD_OUT}, 1 - {name}, {name})")
        for name in ("quality", "toxic")
    }
    sample.labels.withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    modified_docs = add_conflicting_columns(
        sample.documents, "lang", "source"
    ).repartition(3)
    modified_docs.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        query(spark, folder).orderBy("doc_id").toPandas()
        for folder in (sample.folder, tmp_path)
    )
    assert np.allclose(before.score, after.score, atol=1e-4)


def test_linear_time_log_odds_match_pairwise_sum():
    row = features([prose(1, 30).encode()], [[5]])
    parameters = np.random.default_rng(1).normal(size=(NUM_FEATURES, 4))
    terms = parameters[row.columns] * row.values[:, None]
    pairwise_sum = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    assert log_odds(row, parameters)[0] == pytest.approx(
        [terms[:, 0].sum() + pairwise_sum], abs=1e-4
    )


def test_feature_interactions_learn_xor(spark):
    rows = [(n, "same text", n % 2 == 0, "ab"[n // 2 % 2]) for n in range(40)]
    docs = spark.createDataFrame(
        rows, "doc_id BIGINT, text STRING, edited BOOLEAN, site STRING"
    )
    labels = docs.selectExpr("doc_id", "int(edited != (site = 'a')) AS quality")
    scored = score_quality(docs, fit_quality_model(docs, labels, ["edited", "site"]))
    assert scored.join(labels, "doc_id").where("abs(score - quality) > 0.2").isEmpty()


def test_toxicity_model_detects_unseen_misspellings(spark, docs_of):
    # The insult and its misspellings are made up for the test.
    docs = docs_of([prose(n, 30) + " grumblewart" * 2 * (n % 2) for n in range(200)])
    labels = spark.createDataFrame([(n, 1, n % 2) for n in range(200)], LABELS_SCHEMA)
    suffixes = [
        "GRUMBLEWARTS! gruumblewart grumblewort",
        "grumb1ewart " * 5,
        "good morning",
    ]
    unseen_docs = docs_of([f"{prose('unseen', 30)} {suffix}" for suffix in suffixes])
    scored = score_toxicity(unseen_docs, fit_toxicity_model(docs, labels)).orderBy(
        "doc_id"
    )
    assert [row.score >= 0.7 for row in scored.collect()] == [True, True, False]


def test_sample_respects_bounds_and_skips_invalid_labels(spark, docs_of):
    docs = docs_of(["x" * 10] * 60 + ["x" * 500])
    valid_labels = [(n, n % 2, 0) for n in range(3, 61)]
    invalid_labels = [
        (0, None, 0),
        (1, 0, 0),
        (1, 1, 0),
        (2, 7, 0),
        (None, 1, 0),
        (99, 1, 0),
    ]
    labels = spark.createDataFrame(valid_labels + invalid_labels, LABELS_SCHEMA)

    def sample_doc_ids(**bounds):
        rows = collect_labelled_sample(docs, labels, "quality", SampleBounds(**bounds))
        return rows["doc_id"].to_pylist()

    assert sample_doc_ids() == list(range(3, 61))
    assert (len(sample_doc_ids(texts=4)), len(sample_doc_ids(bytes=120))) == (8, 24)


@pytest.mark.parametrize(("fit", "score"), MODELS)
def test_scores_every_edge_case_row(spark, odd_docs, fit, score):
    labels = spark.createDataFrame(
        [(n, n % 2, n % 2) for n in range(10)], LABELS_SCHEMA
    )
    scored = score(
        add_conflicting_columns(odd_docs, "score", "label"),
        fit(odd_docs, labels, steps=20),
    )
    assert_same_rows(scored.select("doc_id", "text"), EDGE_CASE_ROWS)
    scores = {row.text: row.score for row in scored.collect()}
    assert all(0 <= value <= 1 for value in scores.values())
    assert scores[None] == scores[""]


@pytest.mark.parametrize(("fit", "score"), MODELS)
def test_handles_insufficient_training_data(spark, docs_of, fit, score):
    docs = docs_of([None, "", "a b"])
    labels = spark.createDataFrame([(0, 1, 1), (1, 1, 0)], LABELS_SCHEMA)
    untrained_model = fit(docs.limit(0), labels)
    assert score(docs.limit(0), untrained_model).collect() == []
    assert {row.score for row in score(docs, untrained_model).collect()} == {0.5}
    assert all(
        0 <= row.score <= 1 for row in score(docs, fit(docs, labels, steps=5)).collect()
    )
