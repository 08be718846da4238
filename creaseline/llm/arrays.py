"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

from collections.abc import Callable

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Chunk size in 64-bit values, small enough that a chunk and its temporaries fit in the CPU cache.
CACHED_VALUES = 1 << 13


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to zero."""
    nonempty_rows = np.flatnonzero(offsets[1:] > offsets[:-1])
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_rows], axis=0)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), nonempty_sums.dtype)
    sums[nonempty_rows] = nonempty_sums
    return sums


def coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true in each range ``[start, start + width)``."""
    window_ends = np.zeros(size, np.int64)
    window_ends[starts] = starts + width
    return np.maximum.accumulate(window_ends) > np.arange(size)


def compute_in_chunks(
    count: int, chunk_fn: Callable[[int, int], np.ndarray]
) -> np.ndarray:
    """Call ``chunk_fn(start, end)`` per chunk of ``count`` indices and concatenate the results."""
    starts = range(0, max(count, 1), CACHED_VALUES)
    return np.concatenate([chunk_fn(start, start + CACHED_VALUES) for start in starts])


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of unsigned hashes.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its hash. If that leaves any hashes out of order, a cheap second sort of the nearly sorted
    result fixes them.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes.astype(np.uint64)
    keys <<= np.uint64(64 - 8 * hashes.itemsize)
    keys &= ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    presorted = hashes[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the span covered."""

    def hash_chunk(start: int, end: int) -> np.ndarray:
        chunk, span = hashes[start : end + width - 1], 1
        while span < width:
            step = min(span, width - span)
            chunk = mix64(chunk[:-step] * GOLDEN_GAMMA + chunk[step:])
            span += step
        return chunk

    return compute_in_chunks(len(hashes), hash_chunk)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(log_odds, np.float64))
