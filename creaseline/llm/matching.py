"""A distributed index that finds fingerprints shared by multiple senders.

One row per fingerprint would shuffle several times the corpus size. Instead, each sender
deduplicates locally, batches its distinct fingerprints into one request per bucket, and receives
one bit per fingerprint in response. When there are so many buckets that each request would hold
only a few fingerprints, relays combine requests from many senders for a range of buckets and
forward them in the same way. This also deduplicates hot fingerprints that every sender has.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creaseline.llm.arrays import lengths_to_offsets, argsort_hashes
from creaseline.llm.words import to_binary_array

REQUEST_SCHEMA = "sender BIGINT, bucket BIGINT, prints BINARY, anchors BINARY"
RESPONSE_SCHEMA = "sender BIGINT, bucket BIGINT, matched BINARY"
# Maximum number of buckets that senders address directly, without relays.
DIRECT_BUCKETS = 16_384


@dataclass(frozen=True)
class Index:
    """Matches fingerprints of ``lanes`` 64-bit words, comparing the low ``bits`` of each word.

    Senders range-partition on the first word into ``buckets`` ranges, each with ``relays``
    subpartitions.
    """

    lanes: int
    bits: int
    buckets: int
    relays: int

    @classmethod
    def sized(cls, lanes: int, bits: int, buckets: int) -> "Index":
        """Create an index with at least ``buckets`` partitions in total."""
        relays = 1 if buckets <= DIRECT_BUCKETS else math.isqrt(buckets)
        return cls(lanes, bits, math.ceil(buckets / relays), relays)

    @property
    def sent_as(self) -> np.dtype:
        """The dtype senders truncate each word to. Relays need the high bits to choose a bucket."""
        return np.dtype(f"uint{64 if self.relays > 1 else self.bits}")

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return ``RESPONSE_SCHEMA`` rows flagging fingerprints shared by multiple senders.

        A fingerprint is only guaranteed to be flagged if some sender marks it as an anchor.
        """
        if self.relays == 1:
            return requests.groupBy("bucket").applyInArrow(
                lambda batch: self._match(batch), RESPONSE_SCHEMA
            )
        downstream_index = replace(self, buckets=self.buckets * self.relays, relays=1)
        relay_id = expr(
            f"bucket * {self.relays} + pmod(xxhash64(sender), {self.relays})"
        )
        requests_by_relay = requests.withColumn("relay", relay_id).groupBy("relay")

        def forward_requests(batch: pa.Table) -> pa.Table:
            return Fingerprints(downstream_index, *self._received(batch)).questions(
                batch["relay"][0].as_py()
            )

        def route_responses(batch: pa.Table, responses: pa.Table) -> pa.Table:
            return self._reply(
                batch,
                Fingerprints(downstream_index, *self._received(batch)).matched(
                    responses
                ),
            )

        responses = downstream_index.answers(
            requests_by_relay.applyInArrow(forward_requests, REQUEST_SCHEMA)
        )
        return requests_by_relay.cogroup(responses.groupBy("sender")).applyInArrow(
            route_responses, RESPONSE_SCHEMA
        )

    def _match(self, requests: pa.Table) -> pa.Table:
        prints, anchors = self._received(requests)
        _, group_ids = _unique_with_inverse(prints)
        matched = (np.bincount(group_ids) > 1) & _any_per_group(group_ids, anchors)
        return self._reply(requests, matched[group_ids])

    def _sizes(self, requests: pa.Table) -> np.ndarray:
        return pc.binary_length(requests["prints"]).to_numpy() // (
            self.lanes * self.sent_as.itemsize
        )

    def _received(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        prints = np.frombuffer(b"".join(requests["prints"].to_numpy()), self.sent_as)
        return prints.reshape(-1, self.lanes), _unpack_bitmaps(
            requests["anchors"], self._sizes(requests)
        )

    def _reply(self, requests: pa.Table, matched: np.ndarray) -> pa.Table:
        bitmaps = _pack_bitmaps(matched, self._sizes(requests))
        return requests.select(["sender", "bucket"]).append_column("matched", bitmaps)


class Fingerprints:
    """A sender's fingerprints, one per row of ``prints``, with a boolean mask of ``anchors``."""

    def __init__(self, index: Index, prints: np.ndarray, anchors: np.ndarray):
        distinct, self._group = _unique_with_inverse(prints)
        bucket_ids = (distinct[:, 0] >> np.uint64(32)) * np.uint64(
            index.buckets
        ) >> np.uint64(32)
        sizes = np.diff(
            np.searchsorted(bucket_ids.view(np.int64), np.arange(index.buckets + 1))
        )
        self._buckets = np.flatnonzero(sizes)
        self._sizes = sizes[sizes > 0]
        self._prints = distinct.astype(index.sent_as)
        self._anchors = anchors

    def questions(self, sender: int) -> pa.Table:
        """Build one ``REQUEST_SCHEMA`` row per non-empty bucket."""
        offsets = lengths_to_offsets(
            self._sizes * self._prints.shape[1] * self._prints.itemsize
        )
        return pa.table(
            {
                "sender": np.full(len(self._buckets), sender),
                "bucket": self._buckets,
                "prints": to_binary_array(self._prints.tobytes(), offsets).cast(
                    "binary"
                ),
                "anchors": _pack_bitmaps(
                    _any_per_group(self._group, self._anchors), self._sizes
                ),
            }
        )

    def matched(self, responses: pa.Table) -> np.ndarray:
        """Return a mask of the fingerprints flagged in ``responses`` or duplicated locally."""
        remote_matches = _unpack_bitmaps(
            responses.sort_by("bucket")["matched"], self._sizes
        )
        return (remote_matches | (np.bincount(self._group) > 1))[self._group]


def _unique_with_inverse(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and each input row's index into them."""
    order = argsort_hashes(rows[:, 0])
    sorted_rows = rows.take(order, axis=0)
    differs = np.ones(rows.shape, bool)
    differs[1:] = sorted_rows[1:] != sorted_rows[:-1]
    is_group_start = differs[:, 0]
    group_ids = np.empty(len(rows), np.int64)
    if any((lane & ~is_group_start).any() for lane in differs.T[1:]):
        # Distinct rows collide on the first word, so sorting by it may not make duplicates adjacent.
        return np.unique(rows, axis=0, return_inverse=True)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return sorted_rows.compress(is_group_start, axis=0), group_ids


def _any_per_group(group_ids: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Return whether each group has a flagged member."""
    has_flag = np.zeros(group_ids.max(initial=-1) + 1, bool)
    has_flag[group_ids[flags]] = True
    return has_flag


def _valid_bit_mask(sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the non-padding bits in byte-aligned bitmaps of the given sizes."""
    return np.tile([True, False], len(sizes)).repeat(np.c_[sizes, -sizes % 8].ravel())


def _pack_bitmaps(flags: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``flags`` into consecutive chunks of the given sizes and pack each into a bitmap."""
    offsets = lengths_to_offsets((sizes + 7) // 8)
    padded = np.zeros(8 * offsets[-1], bool)
    padded[_valid_bit_mask(sizes)] = flags
    return to_binary_array(np.packbits(padded).tobytes(), offsets).cast("binary")


def _unpack_bitmaps(bitmaps: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    padded = np.unpackbits(np.frombuffer(b"".join(bitmaps.to_numpy()), np.uint8)).view(
        bool
    )
    return padded[_valid_bit_mask(sizes)]
