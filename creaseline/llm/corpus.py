"""Corpus table readers and shared job settings."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level BPE tokenizer path in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


@dataclass(frozen=True)
class Corpus:
    """Reader for a corpus directory that stores each table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Documents with ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` columns."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) ``quality`` and ``toxic`` labels for a subset of ``doc_id`` values."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items (``item_id``, ``text``) that must be excluded from training data."""
        return self._read("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Crawled pages with ``page_id``, ``url`` and ``html`` columns."""
        return self._read("pages")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
