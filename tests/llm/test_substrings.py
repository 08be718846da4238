"""Test anchor-based substring deduplication against a brute-force count of all n-grams."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from creaseline.llm import matching, queries
from creaseline.llm.substrings import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    prose,
    sha256,
    add_conflicting_columns,
    split_words,
)


def reference_substring_removal(rows: list[tuple], window_size: int) -> list[tuple]:
    def get_ngrams(words):
        return [
            " ".join(words[n : n + window_size])
            for n in range(len(words) - window_size + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [n for n, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        deduped_text = " ".join(
            word for n, word in enumerate(words) if n not in removed_indices
        )
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        results.append((doc_id, deduped_text, len(words), len(removed_indices), spans))
    return results


def assert_matches_reference(
    docs, rows: list[tuple], window_size: int, **options
) -> None:
    actual = remove_repeated_passages(docs, window_size, **options).collect()
    assert_same_rows(
        [(*row[:4], tuple(map(tuple, row.repeats))) for row in actual],
        reference_substring_removal(rows, window_size),
    )


def test_sample_corpus_matches_reference(spark, sample_dir, sample_rows):
    expected = [
        (n, *counts, sha256(text))
        for n, text, *counts, _ in reference_substring_removal(sample_rows, 35)
    ]
    assert any(0 < num_removed < num_words for _, num_words, num_removed, _ in expected)
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize("direct", [1000, 3], ids=["direct", "through relays"])
def test_detects_minimum_length_duplicate_at_every_alignment(
    docs_of, monkeypatch, direct
):
    monkeypatch.setattr(matching, "DIRECT_BUCKETS", direct)
    texts = [
        f"{prose((a, b, length, side), prefix_length)} {prose((a, b, length), length)} end{side}"
        for a in range(19)
        for b in range(19)
        for length in (34, 35)
        for side, prefix_length in enumerate((a, b))
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert_matches_reference(
        docs_of(rows), rows, 35, bundle_bytes=9999, bucket_bytes=9999
    )


@pytest.mark.parametrize("window", [1, 2, 11, 12])
def test_handles_overlapping_duplicates_in_small_vocabulary(docs_of, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)] + [
        "c a"
    ]
    assert_matches_reference(
        docs_of(texts), list(enumerate(texts)), window, bundle_bytes=600
    )


def test_fingerprints_sharing_only_first_64_bits_do_not_match():
    hashes = np.array([[5, 1], [5, 2], [5, 1], [4, 2]], np.uint64)
    local_fingerprints = matching.Fingerprints(
        matching.Index.sized(2, 64, 1), hashes, np.ones(4, bool)
    )
    no_remote_matches = pa.table({"bucket": [0], "matched": [bytes(1)]})
    assert local_fingerprints.matched(no_remote_matches).tolist() == [
        True,
        False,
        True,
        False,
    ]


def test_handles_edge_case_rows(odd_docs):
    docs = add_conflicting_columns(odd_docs, "bundle", "n_words")
    assert_matches_reference(docs, EDGE_CASE_ROWS, 35, bundle_bytes=50_000)
    assert remove_repeated_passages(docs.limit(0)).collect() == []
