"""Test SimHash fingerprints and connected components against a brute-force pairwise reference."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from creaseline.llm import queries
from creaseline.llm.hamming import find_hamming_edges
from creaseline.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    prose,
    add_conflicting_columns,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def leaders(num_nodes: int, edges) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def reference_representatives(fingerprints: list[int], max_distance: int) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    return leaders(len(fingerprints), np.argwhere(adjacency).tolist())


def test_sample_corpus_matches_reference(spark, sample_dir, sample_rows):
    ids, texts = zip(*sorted(sample_rows))
    hashes = [reference_fingerprint(text) for text in texts]
    expected = zip(
        ids,
        map("{:016x}".format, hashes),
        (ids[n] for n in reference_representatives(hashes, 4)),
    )
    assert_same_rows(queries.simhash_components(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("distance", "task_values"), [(0, 9999), (4, 9999), (7, 9999), (4, 300)]
)
def test_preserves_connectivity_even_when_oversized_buckets_are_split(
    spark, distance, task_values
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    fingerprints += [flip_random_bits(fingerprints[2], 6) for _ in range(800)]
    for _ in range(1500):
        fingerprints.append(
            flip_random_bits(
                rng.choice(fingerprints), rng.randint(distance, distance + 1)
            )
        )
    fingerprints = sorted(set(fingerprints))
    rows = list(enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()))
    nodes_df = spark.createDataFrame(rows, "node BIGINT, bits BIGINT")
    edges = find_hamming_edges(nodes_df, distance, task_values).collect()
    assert leaders(len(fingerprints), edges) == reference_representatives(
        fingerprints, distance
    )


def test_dense_cluster_produces_bounded_edge_count(spark):
    edges = find_hamming_edges(
        spark.range(1 << 14).selectExpr("id AS node", "id AS bits"), 4
    ).collect()
    assert set(leaders(1 << 14, edges)) == {0}
    assert len(edges) <= 5 << 14


def test_handles_edge_case_rows(odd_docs):
    clusters_df = cluster_near_duplicates(
        add_conflicting_columns(odd_docs, "fingerprint", "component_id", "node")
    )
    assert_same_rows(
        [
            (row.doc_id, row.fingerprint % 2**64, row.component_id)
            for row in clusters_df.collect()
        ],
        [
            (doc_id, reference_fingerprint(text), doc_id if split_words(text) else 1)
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert cluster_near_duplicates(odd_docs.limit(0)).collect() == []


def test_deduplication_keeps_one_row_per_cluster(docs_of):
    text = prose("original", 2000)
    unique_rows = [(3, text), (4, None), (5, prose(1, 40)), (5, prose(2, 40))]
    unique_rows += [(None, prose(3, 40)), (None, prose(4, 40))]
    duplicate_rows = [
        (3, text),
        (None, text),
        (7, text + " more"),
        (8, ""),
        (None, prose(3, 40)),
    ]
    docs = add_conflicting_columns(
        docs_of(duplicate_rows + unique_rows), "identity", "copy"
    )
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, "mine", "mine") for row in unique_rows]
    )


def test_texts_are_shuffled_only_once(sample, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = (
        drop_near_duplicates(sample.documents)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.partition("documents.parquet")[0].count("Exchange") == 1
