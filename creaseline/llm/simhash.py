"""Near-duplicate document clustering with SimHash (Charikar, 2002; Manku et al., 2007)."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from creaseline.llm.arrays import concat_ranges
from creaseline.llm.frames import unique_column_name, utf8_bytes
from creaseline.llm.hamming import find_hamming_edges
from creaseline.llm.tasks import with_computed_columns
from creaseline.llm.words import TokenizedTexts
from creaseline.operators.graphs import connected_components
from creaseline.operators.joins import null_safe_join
from creaseline.session import materialize_parquet

SEED = 42
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def cluster_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Replace each row's ``text`` with its ``fingerprint``, ``component`` and ``component_id``.

    Fingerprints within a Hamming distance of ``distance`` are connected. ``component`` and
    ``component_id`` are the lowest fingerprint and lowest ``doc_id`` in the connected component.
    Fingerprints are deduplicated first, so exact duplicates form a single node.

    Null texts and texts without words have fingerprint 0, which is clustered like any other.
    Duplicate rows are preserved, and rows that share an id are in the same component only if their
    fingerprints are connected. A component with only null ids has a null ``component_id``. Existing
    columns with the output names are replaced. Empty input produces empty output.
    """
    fingerprinted = with_computed_columns(
        docs,
        "fingerprint BIGINT",
        lambda texts: [compute_simhashes(texts, shingle)],
        utf8_bytes(),
    )
    fingerprinted = materialize_parquet(
        fingerprinted.drop("text", "component", "component_id")
    )
    nodes = fingerprinted.groupBy(col("fingerprint").alias("node"))
    nodes = materialize_parquet(nodes.agg(F.min("doc_id").alias("lowest")))
    edges = find_hamming_edges(nodes.selectExpr("node", "node AS bits"), distance)
    components = connected_components(nodes, edges)
    component_ids = components.groupBy("component").agg(
        F.min("lowest").alias("component_id")
    )
    assignments = null_safe_join(
        components.selectExpr("node AS fingerprint", "component"),
        component_ids,
        ["component"],
    )
    return null_safe_join(fingerprinted, assignments, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each component, preserving all columns.

    Null ids sort last, ties are broken by text hash, and exact duplicates are reduced to one row.
    """
    doc_key = struct("doc_id", xxhash64(utf8_bytes()).alias("digest"))
    clusters = cluster_near_duplicates(
        docs.select("doc_id", "text", doc_key.alias("identity")), shingle, distance
    )
    key_col = unique_column_name(docs, "identity")
    row_num_col = unique_column_name(docs, "copy")
    min_key = min_by("identity", struct(isnull("doc_id"), "identity"))
    canonical_keys = (
        clusters.groupBy("component").agg(min_key.alias(key_col)).select(key_col)
    )
    row_num = row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    # Match the join key types exactly so that the window and the join share one shuffle.
    keyed = docs.withColumn(
        key_col, doc_key.cast(canonical_keys.schema[key_col].dataType)
    )
    deduplicated = keyed.withColumn(row_num_col, row_num).filter(f"{row_num_col} = 1")
    return deduplicated.join(canonical_keys, key_col, "semi").drop(key_col, row_num_col)


def compute_simhashes(texts: list[bytes], shingle: int) -> np.ndarray:
    """Compute each text's signed 64-bit SimHash from the XXH64 hashes of its shingles.

    A bit is set if it is set in more than half of the hashes. A shingle is ``shingle`` consecutive
    words with A-Z lowercased. Shorter texts use all their words as a single shingle.
    """
    words = TokenizedTexts(
        TokenizedTexts([text.lower() for text in texts]).joined().to_pylist()
    )
    shingle_counts = np.maximum(words.counts - shingle + 1, words.counts > 0)
    first_word = concat_ranges(words.bounds[:-1], shingle_counts)
    last_word = (
        first_word + np.repeat(np.minimum(words.counts, shingle), shingle_counts) - 1
    )
    data = words.data
    spans = zip(words.starts[first_word].tolist(), words.ends[last_word].tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:end], SEED) for start, end in spans], "<u8"
    )
    bin_offsets = 256 * np.repeat(np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
