"""Detect benchmark contamination using multi-pattern search (Wu and Manber, 1994).

Matching is word-level: A-Z is lowercased, and every non-alphanumeric ASCII character is a
delimiter. Each cursor inspects only the last block of words in its window. A shift table gives the
distance it can skip without missing a match. When the shift is zero, the block's hash selects the
candidate patterns with that suffix, and each is verified against the text word by word.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, sha2, struct

from creaseline.llm.arrays import GOLDEN_GAMMA, coverage_mask, mix64, concat_ranges
from creaseline.llm.frames import unique_column_name, utf8_bytes
from creaseline.llm.tasks import SLICE_BYTES, with_computed_columns
from creaseline.llm.words import PUNCTUATION, TokenizedTexts
from creaseline.operators.joins import null_safe_join
from creaseline.operators.running import with_running_totals
from creaseline.session import materialize_parquet

HITS_SCHEMA = "n_words BIGINT, hit_words ARRAY<INT>, item_ids ARRAY<STRING>"
BLOCK_WORDS = 3
# Words scanned per cursor. Short segments let NumPy advance thousands of cursors at once.
SEGMENT_WORDS = 256


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, index_bytes: int = 8 << 20
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` columns describing benchmark overlap.

    ``benchmark`` has ``item_id`` and ``text`` columns. Every n-gram of ``window`` words in an item
    is a pattern, and shorter items are matched whole. ``hit_words`` holds the positions of matched
    words, and ``item_ids`` the distinct matched ids as sorted strings. The benchmark is broadcast
    in chunks of about ``index_bytes``, and each extra chunk costs another pass over the documents.

    Null text has no words in either input. Items with a null id contribute to ``hit_words`` but
    not ``item_ids``. Each row is searched independently, including duplicates and rows with null
    ids. Existing columns with the output names are overwritten. An empty benchmark produces no
    hits, and an empty corpus produces empty output.
    """
    first_chunk, *remaining_chunks = _split_benchmark(benchmark, index_bytes)
    hits = _find_benchmark_hits(docs, first_chunk, window)
    if not remaining_chunks:
        return hits
    digest_col = unique_column_name(hits, "digest")
    extra_hits_col = unique_column_name(hits, "more")
    texts = docs.select(sha2(utf8_bytes(), 256).alias(digest_col), "text")
    chunk_hits = [
        materialize_parquet(
            _find_benchmark_hits(texts, chunk, window)
            .filter("size(hit_words) > 0")
            .drop("text")
            .distinct()
        )
        for chunk in remaining_chunks
    ]
    extra_hits = reduce(DataFrame.union, chunk_hits).groupBy(digest_col)
    extra_hits = extra_hits.agg(
        collect_list(struct("hit_words", "item_ids")).alias(extra_hits_col)
    )
    merged_cols = {
        name: expr(
            f"sort_array(array_union({name}, coalesce(flatten({extra_hits_col}.{name}), array())))"
        )
        for name in ("hit_words", "item_ids")
    }
    hits = null_safe_join(
        hits.withColumn(digest_col, sha2(utf8_bytes(), 256)), extra_hits, [digest_col]
    )
    return hits.withColumns(merged_cols).drop(digest_col, extra_hits_col)


def _split_benchmark(benchmark: DataFrame, index_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        col("item_id").cast("string"), utf8_bytes().alias("text")
    ).distinct()
    size_expr = "length(text) + coalesce(octet_length(item_id), 0) + 16"
    total_bytes = items.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
    if total_bytes <= index_bytes:
        return [items]
    items = materialize_parquet(
        with_running_totals(items, [], ["item_id", "text"], so_far=size_expr)
    )
    return [
        items.filter(f"so_far DIV {index_bytes} = {n}")
        for n in range(total_bytes // index_bytes + 1)
    ]


def _find_benchmark_hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    table = items.toArrow()
    index = BenchmarkIndex(
        table["item_id"].to_pylist(), table["text"].to_pylist(), window
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    return with_computed_columns(
        docs,
        HITS_SCHEMA,
        lambda texts: broadcast_index.value.search(texts),
        utf8_bytes(),
        slice_bytes=2 * SLICE_BYTES,
    )


class BenchmarkIndex:
    """Index of benchmark n-grams, with one ``PatternTable`` per pattern length.

    The shortest pattern in a table limits its maximum shift, so short items are indexed separately.
    """

    def __init__(self, item_ids: list[str | None], texts: list[bytes], window: int):
        words = TokenizedTexts([text.lower() for text in texts], PUNCTUATION)
        encoded = words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        self._names = pa.array(sorted(set(item_ids) - {None}), pa.string())
        item_indices = (
            pc.index_in(pa.array(item_ids, pa.string()), self._names)
            .fill_null(-1)
            .to_numpy()
        )
        lengths = np.minimum(words.counts, window)
        self._patterns = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            ngram_counts = np.where(lengths == length, words.counts - length + 1, 0)
            starts = concat_ranges(words.bounds[:-1], ngram_counts)
            self._patterns.append(
                PatternTable(
                    word_ids, starts, length, np.repeat(item_indices, ngram_counts)
                )
            )

    def search(self, texts: list[bytes]) -> list:
        """Search the texts for benchmark n-grams and return the ``HITS_SCHEMA`` columns."""
        words = TokenizedTexts([text.lower() for text in texts], PUNCTUATION)
        word_ids = (
            pc.index_in(words.spellings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        is_hit = np.zeros(len(words), bool)
        text_item_pairs = [np.empty(0, np.int64)]
        for table in self._patterns:
            for starts, pattern_ids in table.occurrences(word_ids):
                text_indices = np.searchsorted(words.bounds, starts, "right") - 1
                in_bounds = starts + table.length <= words.bounds[text_indices + 1]
                is_hit |= coverage_mask(starts[in_bounds], table.length, len(words))
                text_item_pairs.append(
                    table.items_in(text_indices[in_bounds], pattern_ids[in_bounds])
                )
        hits = np.flatnonzero(is_hit)
        unique_pairs = np.unique(np.concatenate(text_item_pairs))
        hit_offsets = np.searchsorted(hits, words.bounds)
        positions = hits - np.repeat(words.bounds[:-1], np.diff(hit_offsets))
        item_offsets = np.searchsorted(unique_pairs, np.arange(len(texts) + 1) << 32)
        return [
            words.counts,
            pa.ListArray.from_arrays(hit_offsets, positions.astype(np.int32)),
            pa.ListArray.from_arrays(
                item_offsets, self._names.take(unique_pairs.astype(np.int32))
            ),
        ]


class PatternTable:
    """Shift table and hash buckets for the n-grams of ``length`` word ids at ``starts``."""

    def __init__(
        self,
        word_ids: np.ndarray,
        starts: np.ndarray,
        length: int,
        item_indices: np.ndarray,
    ):
        self.length = length
        self._block = min(BLOCK_WORDS, length)
        self._codes = word_ids
        ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
        _, first_indices, pattern_ids = np.unique(
            ngrams, axis=0, return_index=True, return_inverse=True
        )
        self._starts = starts[first_indices]
        pattern_item_pairs = np.unique(
            (pattern_ids << 32 | item_indices)[item_indices >= 0]
        )
        self._items = pattern_item_pairs.astype(np.int32)
        self._item_bounds = np.searchsorted(
            pattern_item_pairs, np.arange(len(first_indices) + 1) << 32
        )

        suffix_offset = length - self._block
        self._shifts = np.full(
            16 * len(first_indices) + 4096, min(suffix_offset + 1, 255), np.uint8
        )
        for shift in reversed(range(min(suffix_offset + 1, 255))):
            self._shifts[self._slot(word_ids, self._starts + suffix_offset - shift)] = (
                shift
            )
        buckets = self._bucket(word_ids, self._starts)
        self._in_bucket_order = np.argsort(buckets)
        self._buckets = buckets[self._in_bucket_order]

    def occurrences(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (start positions, pattern ids) for the matches in ``word_ids``."""
        starts = self._stops(word_ids)
        buckets = self._bucket(word_ids, starts)
        probes, ends = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )
        while (is_active := probes < ends).any():
            starts = starts[is_active]
            probes = probes[is_active]
            ends = ends[is_active]
            pattern_ids = self._in_bucket_order[probes]
            is_match = np.ones(len(starts), bool)
            for offset in range(self.length):
                is_match &= (
                    word_ids[starts + offset]
                    == self._codes[self._starts[pattern_ids] + offset]
                )
            yield starts[is_match], pattern_ids[is_match]
            probes += 1

    def items_in(self, text_indices: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Return ``text_index << 32 | item_index`` for each item containing a matched pattern."""
        matches = np.unique(text_indices << 32 | pattern_ids)
        starts, ends = (
            self._item_bounds[matches.astype(np.int32) + step] for step in (0, 1)
        )
        return (
            np.repeat(matches >> 32, ends - starts) << 32
            | self._items[concat_ranges(starts, ends - starts)]
        )

    def _stops(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        last_start = len(word_ids) - self.length
        cursors = np.arange(0, last_start + 1, SEGMENT_WORDS)
        candidates = [np.empty(0, np.int64)]
        limits = np.minimum(cursors + SEGMENT_WORDS, last_start + 1)
        while len(cursors):
            shifts = self._shifts[
                self._slot(word_ids, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def _slot(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the block at each start position to a shift table slot."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = hashes * GOLDEN_GAMMA + word_ids[starts + offset].astype(np.uint64)
        return (mix64(hashes) % np.uint64(len(self._shifts))).astype(np.int64)

    def _bucket(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build bucket keys from both suffix and prefix hashes, as many patterns share a suffix."""
        suffix_hashes = self._slot(word_ids, starts + self.length - self._block)
        return suffix_hashes << 32 | self._slot(word_ids, starts)
