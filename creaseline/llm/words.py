"""Vectorised tokenization of text batches, with words stored as offsets into one UTF-8 buffer."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creaseline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    compute_in_chunks,
    mix64,
    concat_ranges,
    row_sums,
)

WHITESPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array of the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts:
    """A batch of texts split on ASCII ``separators``, which must include the space character.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``bounds[t]``.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE):
        self._separators = separators
        # Pad the buffer so an 8-byte read from any position in a word stays in bounds.
        self.data = b" ".join([b"", *texts, b" " * 8])
        is_word_byte = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self.data.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = self.data.translate(None, self._separators)
        return to_binary_array(word_bytes, lengths_to_offsets(self.ends - self.starts))

    def hashes(
        self, seed: int = 0, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a 64-bit hash of each selected word: the sum of its 8-byte block hashes."""
        starts = self.starts[selection]
        ends = self.ends[selection]
        return compute_in_chunks(
            len(starts), lambda lo, hi: self._hashes(starts[lo:hi], ends[lo:hi], seed)
        )

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, optionally filtering them by ``mask``."""
        words, offsets = self.spellings(), self.bounds
        if mask is not None:
            words = words.filter(pa.array(mask))
            offsets = lengths_to_offsets(mask)[offsets]
        space = pa.scalar(b" ", pa.large_binary())
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, words), space)

    def _hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
        hashes = self._pieces(starts, ends, seed)
        long_words = np.flatnonzero(ends - starts > 8)
        starts = starts[long_words] + 8
        ends = ends[long_words]
        block_counts = (ends - starts + 7) >> 3
        offsets = lengths_to_offsets(block_counts)
        block_starts = np.repeat(
            starts - 8 * offsets[:-1], block_counts
        ) + 8 * np.arange(offsets[-1])
        hashes[long_words] += row_sums(
            self._pieces(block_starts, np.repeat(ends, block_counts), seed), offsets
        )
        return hashes

    def _pieces(
        self, block_starts: np.ndarray, ends: np.ndarray, seed: int
    ) -> np.ndarray:
        """Hash each block of up to 8 bytes, mixing in the number of bytes remaining in its word."""
        remaining = (ends - block_starts).view(np.uint64)
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[
            block_starts
        ]
        blocks <<= np.uint64(64) - np.uint64(8) * np.minimum(remaining, np.uint64(8))
        return mix64(blocks + mix64(remaining + np.uint64(seed << 32)) * GOLDEN_GAMMA)
