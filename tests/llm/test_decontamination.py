"""Tests for the benchmark overlap search against a brute-force sliding-window reference."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creaseline.llm import queries
from creaseline.llm.decontamination import (
    BenchmarkIndex,
    PatternTable,
    find_benchmark_passages,
)
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    prose,
    sha256,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def reference_search(texts: list, items: list[tuple], window: int) -> list[tuple]:
    def split_words(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    results = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for words in map(split_words, texts):
        hits, matched_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                len(words),
                tuple(sorted(hits)),
                tuple(sorted(map(str, matched_ids - {None}))),
            )
        )
    return results


def test_sample_corpus_overlap_matches_reference(spark, sample, sample_rows):
    reference = reference_search(
        [text for _, text in sample_rows], sample.benchmark.collect(), 10
    )
    expected = [
        (
            doc_id,
            word_count,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(hits),
        )
        for (doc_id, _), (word_count, hits, item_ids) in zip(sample_rows, reference)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample.folder), expected)


@settings(deadline=None)
@given(st.integers(), st.integers(1, 7))
def test_search_matches_reference_with_dense_overlaps(seed, window):
    rng = random.Random(seed)
    texts = [
        ",".join(rng.choices("aAbcé", k=rng.choice([0, 3, 400]))) for _ in range(4)
    ]
    items = [
        (str(n), " ".join(rng.choices("abÉ", k=rng.randint(0, 9))))
        for n in range(8, 13)
    ]
    index = BenchmarkIndex(
        [item_id for item_id, _ in items], [text.encode() for _, text in items], window
    )
    word_counts, hits, matched_ids = index.search([text.encode() for text in texts])
    actual = zip(
        word_counts.tolist(),
        map(tuple, hits.to_pylist()),
        map(tuple, matched_ids.to_pylist()),
    )
    assert list(actual) == reference_search(texts, items, window)


def test_skips_most_positions_in_unrelated_text():
    patterns = PatternTable(np.arange(100), np.arange(91), 10, np.zeros(91, np.int64))
    assert len(patterns._stops(np.arange(1000, 101_000))) < 1000


@pytest.mark.parametrize(
    "index_bytes", [1 << 20, 200], ids=["one part", "several parts"]
)
def test_handles_edge_case_documents_and_items(spark, odd_docs, index_bytes):
    suffix = " ".join(prose("very long", 200_000).split()[-12:])
    items = [
        (10, suffix),
        (9, suffix),
        (9, suffix),
        (None, "ONE!"),
        (3, None),
        (4, "?"),
    ]
    items += [(5, "la, la"), (6, prose("repeated row", 20))]
    docs = add_conflicting_columns(odd_docs, "n_words", "digest", "more")
    actual = find_benchmark_passages(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), 10, index_bytes
    )
    expected = reference_search([text for _, text in EDGE_CASE_ROWS], items, 10)
    assert_same_rows(
        [
            (
                row.doc_id,
                row.more,
                row.n_words,
                tuple(row.hit_words),
                tuple(row.item_ids),
            )
            for row in actual.collect()
        ],
        [
            (doc_id, "mine", *result)
            for (doc_id, _), result in zip(EDGE_CASE_ROWS, expected)
        ],
    )


def test_handles_empty_tables(spark, docs_of):
    items = spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
    assert find_benchmark_passages(docs_of([]), items).collect() == []
    assert find_benchmark_passages(docs_of(["a b"]), items.limit(0)).first()[2:] == (
        2,
        [],
        [],
    )
