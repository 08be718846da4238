"""Queries that run each operator on a corpus directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    transform,
)

from creaseline.functions.columns import aliased_columns
from creaseline.llm import pii, quality_model, quality_rules, toxicity
from creaseline.llm.corpus import (
    EOS_TOKEN_ID,
    SEQUENCE_LENGTH,
    Corpus,
    get_tokenizer_path,
)
from creaseline.llm.decontamination import find_benchmark_passages
from creaseline.llm.extraction import extract_main_text
from creaseline.llm.frames import utf8_bytes
from creaseline.llm.packing import pack_best_fit
from creaseline.llm.pii_labelers import KINDS
from creaseline.llm.sharding import assign_shards
from creaseline.llm.simhash import cluster_near_duplicates
from creaseline.llm.substrings import remove_repeated_passages
from creaseline.llm.tokens import tokenize_and_chunk
from creaseline.session import materialize_parquet

# Hold out a third of the documents from classifier training for evaluation.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality with a factorisation machine."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents
    labels = corpus.labels.filter(f"NOT ({IS_HELD_OUT})")
    model = quality_model.fit_quality_model(docs, labels, metadata=["n_chars"])
    return _select_predictions(quality_model.score_quality(docs, model), threshold=0.5)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence and an offset within it."""
    docs = Corpus(spark, data_dir).documents
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return pack_best_fit(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards whose row counts differ by at most one."""
    doc_sizes = Corpus(spark, data_dir).documents.select(
        "doc_id",
        *aliased_columns(
            size=length(utf8_bytes()).cast("bigint") + 8,
            text_crc32=crc32(utf8_bytes()),
            law="'rows'",
        ),
    )
    return assign_shards(doc_sizes, shards=24).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic using subword features."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents
    labels = corpus.labels.filter(f"NOT ({IS_HELD_OUT})")
    model = toxicity.fit_toxicity_model(docs, labels)
    return _select_predictions(toxicity.score_toxicity(docs, model), threshold=0.7)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a digest of the matching item ids."""
    corpus = Corpus(spark, data_dir)
    return find_benchmark_passages(
        corpus.documents, corpus.benchmark, window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(Corpus(spark, data_dir).pages)
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate cluster."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    return cluster_near_duplicates(docs, shingle=4, distance=4).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by dropping repeated 35-word passages."""
    deduplicated = remove_repeated_passages(
        Corpus(spark, data_dir).documents, window=35
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes its language's calibrated rules."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents.select("doc_id", "lang", "text")
    stats_df = materialize_parquet(
        quality_rules.with_text_statistics(docs).drop("text")
    )
    cutoffs = quality_rules.calibrate_cutoffs(stats_df, corpus.labels)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = quality_rules.apply_cutoffs(stats_df, cutoffs)
    return results.select("doc_id", *count_cols, "base_failed", "kept")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with a count for each base kind."""
    docs = Corpus(spark, data_dir).documents
    counts = {
        f"n_{kind.name}": f"bigint(size(filter(spans, span -> span.kind = '{kind.name}')))"
        for kind in KINDS
        if kind.is_base
    }
    base_digest = sha2(_format_spans(expr("filter(spans, span -> span.is_base)")), 256)
    pii_df = pii.detect_pii(docs, pii.fit_span_model(docs))
    return pii_df.select(
        "doc_id",
        *aliased_columns(
            **counts, base_sha256=base_digest, spans=_format_spans(col("spans"))
        ),
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = f"int(score >= {threshold}D) AS predicted"
    return scored.selectExpr("doc_id", f"{IS_HELD_OUT} AS held_out", "score", predicted)


def _format_spans(spans: Column) -> Column:
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")
