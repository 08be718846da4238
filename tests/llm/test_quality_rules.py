"""Test text statistics against a Python reference and verify cutoff calibration guarantees."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from creaseline.llm import queries
from creaseline.llm.corpus import Corpus
from creaseline.llm.quality_rules import (
    apply_cutoffs,
    binomial_tail,
    calibrate_cutoffs,
    with_text_statistics,
)
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, prose, add_conflicting_columns, split_words

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + i
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_sample_corpus_matches_reference(spark, sample_dir, sample_rows):
    result_df = queries.rule_verdicts(spark, sample_dir)
    assert_same_rows(
        result_df.drop("kept"),
        [(doc_id, *reference_counts(text)) for doc_id, text in sample_rows],
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_rejects_low_quality_and_retains_high_quality_text(spark, large_dir):
    result_df = queries.rule_verdicts(spark, large_dir).filter("NOT base_failed")
    labeled_df = result_df.join(Corpus(spark, large_dir).labels, "doc_id")
    retention_rates = dict(
        labeled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.995


def test_computes_edge_case_statistics_without_python_udfs(docs_of):
    rows = EDGE_CASE_ROWS + [
        (20, "a\n \na\r\n \na\n#<"),
        (21, "a b c d e x a b c d e"),
        (22, "a " * 6),
    ]
    stats_df = with_text_statistics(
        add_conflicting_columns(docs_of(rows), "n_words", "words", "body", "i", "this")
    )
    assert_same_rows(
        stats_df.select("doc_id", *COUNT_COLUMNS),
        [(n, *reference_counts(t)) for n, t in rows],
    )
    assert "Python" not in stats_df._jdf.queryExecution().executedPlan().toString()


def test_binomial_tails_are_exact(spark):
    cases = [(0, 59), (3, 200), (1000, 21_000), (2400, 50_000)]

    def reference_tail(k, n):
        log_terms = (
            math.lgamma(n + 1)
            - math.lgamma(i + 1)
            - math.lgamma(n - i + 1)
            - i * math.log(19)
            for i in range(k + 1)
        )
        return sum(math.exp(log_term + n * math.log(0.95)) for log_term in log_terms)

    cases_df = spark.createDataFrame([*cases, (10, 200)], "k BIGINT, n BIGINT")
    actual = [
        row[0] for row in cases_df.select(binomial_tail("k", "n", 0.05)).collect()
    ]
    assert actual == pytest.approx([*(reference_tail(*case) for case in cases), 1])


def test_validates_cutoffs_on_holdout_per_stratum(spark):
    def make_rows(lang, good_symbols, bad_symbols, count):
        return [
            (
                lang,
                prose(n, 40) + "#" * (good_symbols if n % 5 else bad_symbols),
                int(n % 5 > 0),
            )
            for n in range(count)
        ]

    rows = (
        make_rows("prose", 0, 60, 400)
        + make_rows(None, 60, 600, 400)
        + make_rows("rare", 0, 60, 30)
    )
    docs = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id BIGINT, lang STRING, text STRING, quality INT",
    )
    stats_df = with_text_statistics(
        add_conflicting_columns(docs, "kept", "limits", "stratum")
    )
    cutoffs_df = calibrate_cutoffs(stats_df, docs.select("doc_id", "quality"))
    assert all(
        row.p_value <= 0.05 / 3 and row.good_rejected == 0
        for row in cutoffs_df.collect()
    )
    rejected_df = (
        apply_cutoffs(stats_df, cutoffs_df)
        .filter("NOT kept")
        .groupBy("lang", "quality")
        .count()
    )
    assert_same_rows(rejected_df, [("prose", 0, 80), (None, 0, 80)])


def test_relaxes_cutoffs_that_fail_holdout_validation(spark):
    symbol_count_sql = (
        "CASE WHEN id % 5 = 0 THEN 60 WHEN pmod(xxhash64(id), 3) = 0 THEN 0 ELSE 40 END"
    )
    docs = spark.range(600).selectExpr(
        "id AS doc_id",
        "'any' AS lang",
        f"concat('{prose(0, 40)}', repeat('#', {symbol_count_sql})) AS text",
        "int(id % 5 > 0) AS quality",
    )
    stats_df = with_text_statistics(docs)
    result_df = apply_cutoffs(stats_df, calibrate_cutoffs(stats_df, docs))
    assert result_df.filter("int(kept) != quality").isEmpty()


def test_applies_only_base_rules_without_labels(spark, odd_docs):
    labels_df = spark.createDataFrame([], "doc_id BIGINT, quality INT")
    stats_df = with_text_statistics(
        odd_docs.withColumn("lang", lit(None).cast("string"))
    )
    result_df = apply_cutoffs(stats_df, calibrate_cutoffs(stats_df, labels_df))
    expected = [
        (doc_id, not reference_counts(text)[-1]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df.select("doc_id", "kept"), expected)
