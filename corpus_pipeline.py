"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
labels and benchmark. Every stage except the last preserves its input columns, regardless of their
names. Rows with a null id get no special handling, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from creaseline.llm import pii, quality_rules, simhash
from creaseline.llm.corpus import (
    EOS_TOKEN_ID,
    SEQUENCE_LENGTH,
    Corpus,
    get_tokenizer_path,
)
from creaseline.llm.decontamination import find_benchmark_passages
from creaseline.llm.frames import filter_preserving_schema, refresh_char_count
from creaseline.llm.packing import pack_best_fit
from creaseline.llm.tokens import tokenize_and_chunk
from creaseline.session import materialize_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Keeps duplicates."""
    labels = Corpus(spark, sf_dir).labels
    return filter_preserving_schema(
        docs, lambda df: quality_rules.filter_by_quality_rules(df, labels), "lang"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest id. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    benchmark = Corpus(spark, sf_dir).benchmark
    return filter_preserving_schema(
        docs,
        lambda df: find_benchmark_passages(df, benchmark).filter("size(hit_words) = 0"),
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return refresh_char_count(pii.mask_pii(docs, pii.fit_span_model(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return chunks with their token ``ids`` and packed positions. Null text yields only EOS."""
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return pack_best_fit(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs
