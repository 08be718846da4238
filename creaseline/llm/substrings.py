"""Exact substring deduplication across a corpus, using fixed-size blocks as anchors.

Each text is indexed by its consecutive, non-overlapping blocks of half a window. Every window
contains a full block, so a repeated window is guaranteed to produce a hit when the index is probed
with the block at every position. Each hit is then extended word by word in both directions, and
extensions that also match elsewhere are merged into maximal repeats.

Occurrences are never compared pairwise, so cost is linear in the number of occurrences. Texts are
shuffled in compressed bundles of bounded size. Probes compare 32 bits within their bucket, since a
false positive only costs an extra extension; extensions compare 128 bits.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from creaseline.llm.arrays import coverage_mask, window_hashes
from creaseline.llm.frames import utf8_bytes
from creaseline.llm.matching import REQUEST_SCHEMA, Fingerprints, Index
from creaseline.llm.tasks import add_package_to_worker_path, slice_by_bytes
from creaseline.llm.words import TokenizedTexts
from creaseline.session import materialize_checkpoint

RESULT_SCHEMA = """
    doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT,
    repeats ARRAY<STRUCT<start BIGINT, end BIGINT>>
"""


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    bundle_bytes: int = 4 << 20,
    bucket_bytes: int = 12 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including the first and repeats within one text. Returns
    ``doc_id``, the remaining ``text`` joined with single spaces, ``n_words``, ``n_removed``, and
    ``repeats`` as end-exclusive word ranges. A task holds ``bundle_bytes`` of text at a time, or
    the fingerprints for ``bucket_bytes`` of text.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows match each other. Other columns are ignored. Empty input produces empty output.
    """
    add_package_to_worker_path(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("bigint"), utf8_bytes().alias("text"))
    bundles = texts.mapInArrow(
        lambda batches: _serialize_bundles(batches, bundle_bytes),
        "bytes BIGINT, rows BINARY",
    )
    bundles = materialize_checkpoint(
        bundles.withColumn("bundle", monotonically_increasing_id())
    )
    total_bytes = bundles.selectExpr("coalesce(sum(bytes), 0)").first()[0]
    n_buckets = max(
        total_bytes // bucket_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )
    block_index = Index.sized(1, 32, n_buckets)
    window_index = Index.sized(2, 64, n_buckets)

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from DocumentBundle(
                    batch.slice(row, 1), window, block_index, window_index
                ).probe().to_batches()

    def apply_to_bundles(
        responses: DataFrame, step: Callable, schema: str
    ) -> DataFrame:
        cogrouped = bundles.groupBy("bundle").cogroup(responses.groupBy("sender"))
        return cogrouped.applyInArrow(
            lambda bundle, bundle_responses: step(
                DocumentBundle(bundle, window, block_index, window_index),
                bundle_responses,
            ),
            schema,
        )

    hits = block_index.answers(bundles.mapInArrow(build_probes, REQUEST_SCHEMA))
    hits = materialize_checkpoint(hits.withColumn("on_blocks", lit(True)))
    matches = window_index.answers(
        apply_to_bundles(hits, DocumentBundle.extend, REQUEST_SCHEMA)
    )
    return apply_to_bundles(
        hits.union(matches.withColumn("on_blocks", lit(False))),
        DocumentBundle.cut,
        RESULT_SCHEMA,
    )


def _serialize_bundles(
    batches: Iterator[pa.RecordBatch], bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], bundle_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[row_slice])
            size = pc.sum(pc.binary_length(batch["text"][row_slice])).as_py()
            yield pa.record_batch(
                {"bytes": [size], "rows": [sink.getvalue().to_pybytes()]}
            )


class DocumentBundle:
    """A batch of documents with the three deduplication steps: ``probe``, ``extend`` and ``cut``.

    Each step recomputes the previous step's lookup requests, which is cheaper than storing them.
    """

    def __init__(
        self, bundle: pa.Table, window: int, block_index: Index, window_index: Index
    ):
        self._number = bundle["bundle"][0].as_py()
        self._window = window
        self._block = (window + 1) // 2
        self._block_index = block_index
        self._window_index = window_index
        self._rows = pa.ipc.open_stream(bundle["rows"][0].as_buffer()).read_all()
        self._words = TokenizedTexts(self._rows["text"].to_pylist())

    def probe(self) -> pa.Table:
        """Build lookup requests for the block at every position, marking aligned ones as anchors."""
        return self._blocks()[1].questions(self._number)

    def extend(self, responses: pa.Table) -> pa.Table:
        """Build lookup requests for every window that contains a matched block."""
        return self._extensions(responses)[1].questions(self._number)

    def cut(self, responses: pa.Table) -> pa.Table:
        """Return the documents with matched windows removed."""
        words, (starts, fingerprints) = self._words, self._extensions(responses)
        matched_starts = starts[
            fingerprints.matched(responses.filter(pc.invert(responses["on_blocks"])))
        ]
        is_removed = coverage_mask(matched_starts, self._window, len(words))
        continues_span = (
            is_removed[1:] & is_removed[:-1] & (words.text_of[1:] == words.text_of[:-1])
        )
        starts = np.flatnonzero(is_removed & ~np.r_[False, continues_span])
        ends = np.flatnonzero(is_removed & ~np.r_[continues_span, False]) + 1
        doc_offsets = words.bounds[words.text_of[starts]]
        repeats = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self._rows["doc_id"],
                "text": words.joined(~is_removed).cast("binary").view("string"),
                "n_words": words.counts,
                "n_removed": np.bincount(
                    words.text_of[is_removed], minlength=len(words.counts)
                ),
                "repeats": pa.ListArray.from_arrays(
                    np.searchsorted(starts, words.bounds), repeats
                ),
            }
        )

    def _blocks(self) -> tuple[np.ndarray, Fingerprints]:
        words = self._words
        starts = words.window_starts(self._block)
        is_aligned = (starts - words.bounds[words.text_of[starts]]) % self._block == 0
        hashes = window_hashes(words.hashes(), self._block)[starts][:, None]
        return starts, Fingerprints(self._block_index, hashes, is_aligned)

    def _extensions(self, responses: pa.Table) -> tuple[np.ndarray, Fingerprints]:
        words = self._words
        max_offset = self._window - self._block
        block_starts, block_fingerprints = self._blocks()
        hits = block_starts[
            block_fingerprints.matched(responses.filter(responses["on_blocks"]))
        ]
        starts = words.window_starts(self._window)
        starts = starts[
            coverage_mask(hits, max_offset + 1, len(words))[starts + max_offset]
        ]
        covered_indices = np.flatnonzero(
            coverage_mask(starts, self._window, len(words))
        )
        hash_halves = [
            window_hashes(words.hashes(seed, covered_indices), self._window)
            for seed in (0, 1)
        ]
        hashes = np.stack(hash_halves, axis=1).take(
            np.searchsorted(covered_indices, starts), axis=0
        )
        return starts, Fingerprints(
            self._window_index, hashes, np.ones(len(starts), bool)
        )
