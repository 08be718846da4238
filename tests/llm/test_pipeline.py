"""Tests for the corpus pipeline stages, including edge-case rows and empty input."""

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from creaseline.llm.corpus import get_tokenizer_path
from creaseline.session import materialize_parquet
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, prose, add_conflicting_columns

CLEAN = prose("clean", 1500)
QUOTED = prose("test item", 15)
ROWS = [
    (1, CLEAN),
    (2, CLEAN.replace("ba", "BA") + " extra"),
    (3, f"{prose(3, 50)} {QUOTED}"),
    (4, "too short"),
    (5, None),
    # The email address is synthetic.
    (6, f"{prose(6, 50)} someone@example.org"),
]


@pytest.fixture(scope="module")
def documents_of(docs_of):
    def build_documents(rows):
        null_string = lit(None).cast("string")
        text_length = length("text").cast("bigint")
        return docs_of(rows).withColumns(
            {"lang": null_string, "source": null_string, "n_chars": text_length}
        )

    return build_documents


@pytest.fixture(scope="module")
def folder(spark, documents_of, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents_of(ROWS),
        "labels": spark.createDataFrame([(1, 1), (4, 0)], "doc_id BIGINT, quality INT"),
        "benchmark": spark.createDataFrame(
            [(1, QUOTED)], "item_id BIGINT, text STRING"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_packs_only_clean_masked_text(spark, folder):
    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, folder).orderBy("doc_id", "piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == {1: CLEAN, 6: f"{prose(6, 50)} [EMAIL]"}


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.drop_low_quality, {0, 1, 2, 3, 4, 9, 11, 12}),
        (corpus_pipeline.drop_near_duplicates, {1, 2, 6, 9}),
        (corpus_pipeline.drop_contaminated, set()),
        (corpus_pipeline.mask_personal_data, set()),
    ],
)
def test_stage_preserves_all_columns_of_edge_case_rows(
    spark, documents_of, folder, stage, dropped
):
    def build_documents(rows):
        return add_conflicting_columns(
            documents_of(rows), "kept", "n_words", "fingerprint", "spans", "a.b"
        )

    actual_df = stage(spark, build_documents(EDGE_CASE_ROWS), folder)
    expected_df = build_documents(
        [row for n, row in enumerate(EDGE_CASE_ROWS) if n not in dropped]
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_all_stages_handle_empty_corpus(spark, documents_of, folder):
    docs = documents_of([])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize_parquet(stage(spark, docs, folder))
        assert docs.isEmpty()
