"""Tokenization and chunking of documents to fit a training sequence."""

import json
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from creaseline.llm.arrays import lengths_to_offsets
from creaseline.llm.frames import utf8_bytes
from creaseline.llm.tasks import SLICE_BYTES, with_computed_columns
from creaseline.llm.words import to_binary_array

# Per-worker memory budget for the cache of words and their token ids.
REMEMBERED_BYTES = 64 << 20
WORDS_PER_CALL = 2000
# The last two UTF-8 bytes of every non-ASCII whitespace character.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:], "big")
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length``, and ``ids`` (little-endian uint32). Only a document's first chunk can be shorter than
    ``capacity``. ``tokenizer_path`` is a ``tokenizers`` JSON file, needed only on the driver.

    Null or empty text produces one chunk containing ``end_id``. Rows are chunked independently,
    including duplicates and null ids. Other columns are ignored. Empty input produces empty output.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    eos_bytes = end_id.to_bytes(4, "little")

    def chunk_texts(texts: list[bytes]) -> list[list]:
        return [
            [
                _pieces(ids + eos_bytes, capacity)
                for ids in _get_encoder(definition.value).encode(texts)
            ]
        ]

    schema = "pieces ARRAY<STRUCT<piece INT, start BIGINT, length BIGINT, ids BINARY>>"
    texts = docs.select("doc_id", "text")
    encoded = with_computed_columns(
        texts, schema, chunk_texts, utf8_bytes(), slice_bytes=6 * SLICE_BYTES
    )
    return encoded.select("doc_id", inline("pieces"))


def _pieces(ids: bytes, capacity: int) -> list[tuple]:
    n_tokens = len(ids) // 4
    ends = range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity)
    return [
        (chunk_index, start, end - start, ids[4 * start : 4 * end])
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of each distinct word.

    Byte-level BPE never merges across word boundaries, so a text's ids are the concatenation of
    its words' ids. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(json.loads(definition))
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each text, packed as four bytes per id."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = (
            _word_boundary_mask(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids_by_word = self._recall(words.dictionary.cast("binary"))
        _, offsets, ids = ids_by_word.take(words.indices).buffers()
        output_offsets = np.frombuffer(offsets, np.int32)[
            np.searchsorted(boundaries, text_offsets)
        ]
        return to_binary_array(ids or b"", output_offsets.astype(np.int64)).to_pylist()

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, tokenizing and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Evict the newest entries, which are mostly rare words.
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(pa.array(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(start, WORDS_PER_CALL)
            for start in range(0, len(misses), WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._tokenise, batches)])
        self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)

    def _tokenise(self, words: pa.Array) -> pa.Array:
        decoded = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        id_bytes = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        return to_binary_array(
            id_bytes, 4 * lengths_to_offsets(list(map(len, ids)))
        ).cast("binary")


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(definition)


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" .,")
            for token in definition.get("added_tokens", [])
        )
    )


def _word_boundary_mask(data: bytes) -> np.ndarray:
    """Mark spaces not preceded by whitespace, and periods or commas preceded by a-z."""
    padded = np.frombuffer(b"  " + data + b"\0", np.uint8)
    previous, current = padded[1:-1], padded[2:]
    is_word_end = (current == ord(" ")) & (previous > ord(" "))
    non_ascii_ends = np.flatnonzero(is_word_end & (previous >= 0x80))
    suffixes = padded[non_ascii_ends].astype(np.int64) << 8 | previous[non_ascii_ends]
    is_word_end[non_ascii_ends[np.isin(suffixes, UNICODE_SPACE_SUFFIXES)]] = False
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    return is_word_end | after_letter & ((current == ord(".")) | (current == ord(",")))
