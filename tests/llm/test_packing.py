"""Tests comparing token chunks with the reference tokenizer, and packing with sequential best fit."""

import bisect
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creaseline.llm import packing, queries, tokens
from creaseline.llm.corpus import get_tokenizer_path
from creaseline.llm.packing import pack_best_fit, assemble_sequences
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, prose, add_conflicting_columns

FRAGMENTS = [*"ab Z7é.,!'\n\t\x1c\x85  　🏏", "'s", "  ", "<|endoftext|>"]
MIXED_LENGTHS = random.Random(1).choices(range(1, 70), k=3000)


def reference_token_ids(tokenizer_path: str, texts: list) -> list[list[int]]:
    inputs = [text or "" for text in texts]
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(tokenizer_path).encode_batch(
            inputs, False, False
        )
    ]


def reference_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(get_tokenizer_path(), [text for _, text in rows])
    ):
        ids = np.array([*ids, 2], "<u4")
        boundaries = sorted({0, *range(len(ids), 0, -capacity)})
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def assert_well_packed(rows: list, capacity: int) -> None:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1 + 1.005 * sequential_best_fit(
        [row.length for row in rows], capacity
    )


@pytest.fixture(scope="module")
def encoders():
    return tokens.CachingEncoder(
        Path(get_tokenizer_path()).read_text()
    ), Tokenizer.from_file(get_tokenizer_path())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    actual = encoder.encode([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cache_eviction_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [prose(n, 90) for n in range(9)]
    encoder = tokens.CachingEncoder(Path(path).read_text())
    actual = [
        np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist()
        for text in texts
    ]
    assert actual == reference_token_ids(path, texts)


def test_chunks_and_packs_sample_corpus(spark, sample_dir, sample_rows):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(sample_rows, 1024)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert_well_packed(rows, 1024)


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs):
    chunks = tokens.tokenize_and_chunk(
        add_conflicting_columns(odd_docs, "pieces"), get_tokenizer_path(), 500, 2
    )
    packed = pack_best_fit(
        add_conflicting_columns(chunks, "row", "offset", "size"), 500
    )
    sequences_by_id = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    rows = packed.collect()
    assert {(row.row, row.size) for row in rows} == {("mine", "mine")}
    actual = [
        (*row[:4], sequences_by_id[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in rows
    ]
    assert_same_rows(actual, reference_chunks(EDGE_CASE_ROWS, 500))


@pytest.mark.parametrize(
    "lengths",
    [[1] * 5000, [40] * 301, [50] * 7 + [51, 49, 100], MIXED_LENGTHS],
    ids=["tiny", "equal", "halves", "mixed"],
)
def test_packing_efficiency_matches_sequential_best_fit(spark, configure, lengths):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chunks = spark.createDataFrame([(length,) for length in lengths], "length INT")
    rows = pack_best_fit(chunks, 100).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert_well_packed(rows, 100)


def test_handles_empty_input_and_invalid_lengths(spark, docs_of):
    assert (
        pack_best_fit(
            tokens.tokenize_and_chunk(docs_of([]), get_tokenizer_path(), 8, 2), 8
        ).collect()
        == []
    )
    invalid_chunks = spark.createDataFrame([(None,), (0,), (9,)], "length INT")
    assert_same_rows(
        pack_best_fit(invalid_chunks, 8),
        [(length, None, None) for length in (None, 0, 9)],
    )


def test_superstep_plans_are_sized_by_remaining_rows(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "999"})
    size_estimates, partition_counts = [], set()

    def spy_on_sweep(state, places, original_sweep=packing._sweep):
        size_estimates.append(
            state._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        partition_counts.add(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return original_sweep(state, places)

    monkeypatch.setattr(packing, "_sweep", spy_on_sweep)
    pack_best_fit(
        spark.createDataFrame([(length,) for length in MIXED_LENGTHS], "length INT"),
        100,
    )
    assert len(size_estimates) > 2 and max(size_estimates[1:]) < 10_000_000
    assert partition_counts == {spark.sparkContext.defaultParallelism}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "999"
