"""Test the vectorized text helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creaseline.llm import arrays
from creaseline.llm.arrays import argsort_hashes, window_hashes
from creaseline.llm.frames import utf8_bytes
from creaseline.llm.tasks import slice_by_bytes, with_computed_columns
from creaseline.llm.words import TokenizedTexts
from tests.llm.texts import prose, add_conflicting_columns


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é \t\n", max_size=60).map(str.encode), max_size=6))
def test_tokens_match_split_and_share_hashes_iff_equal(texts):
    tokenized = TokenizedTexts(texts)
    expected = [word for text in texts for word in text.split()]
    assert tokenized.spellings().to_pylist() == expected
    assert tokenized.joined().to_pylist() == [b" ".join(text.split()) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b"]), max_size=80), st.integers(1, 12))
def test_windows_share_hashes_iff_equal(words, width):
    hashes = window_hashes(TokenizedTexts([b" ".join(words)]).hashes(), width).tolist()
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


@pytest.mark.parametrize("run", [1, 7, 100])
def test_hashes_are_independent_of_chunk_size(monkeypatch, run):
    tokenized = TokenizedTexts([prose(1, 99).encode(), b"x" * 50])
    hashes = tokenized.hashes(seed=1)
    indices = np.arange(3, 100, 4)
    expected_window_hashes = window_hashes(hashes, 35)
    monkeypatch.setattr(arrays, "CACHED_VALUES", run)
    assert tokenized.hashes(1, indices).tolist() == hashes[indices].tolist()
    assert (
        window_hashes(tokenized.hashes(seed=1), 35).tolist()
        == expected_window_hashes.tolist()
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)),
    st.sampled_from(["u4", "u8"]),
)
def test_argsort_is_exact_when_only_low_bits_differ(values, dtype):
    hashes = np.array(values, np.uint64).astype(dtype)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


def test_slices_are_size_bounded_and_cover_all_rows():
    sizes = np.array([0, 900, 5000, 10, 10, 0, 700, 700])
    slices = list(slice_by_bytes(pa.array([b"x" * size for size in sizes]), 1000))
    assert (
        np.concatenate([sizes[row_slice] for row_slice in slices]).tolist()
        == sizes.tolist()
    )
    assert all(sizes[row_slice][:-1].sum() < 1000 for row_slice in slices)


def test_filter_on_computed_column_evaluates_udf_once(docs_of):
    docs = add_conflicting_columns(docs_of(["ab", "c"]), "size", "record", "odd.name")
    computed_df = with_computed_columns(
        docs, "size INT", lambda texts: [list(map(len, texts))], utf8_bytes()
    )
    filtered_df = computed_df.filter("size > 1")
    assert (
        filtered_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert filtered_df.collect() == [(0, "ab", 2, "mine", "mine")]
