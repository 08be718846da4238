"""Fixtures for small test corpora and the sample corpus."""

import pytest

from creaseline.llm.corpus import Corpus
from tests.llm.texts import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def docs_of(spark):
    """Return a factory that builds documents from (doc_id, text) pairs or texts numbered from 0."""

    def build_docs(rows, partitions=3):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        return spark.createDataFrame(rows, "doc_id BIGINT, text STRING").coalesce(
            partitions
        )

    return build_docs


@pytest.fixture(scope="session")
def odd_docs(docs_of):
    return docs_of(EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> Corpus:
    return Corpus(spark, sample_dir)


@pytest.fixture(scope="session")
def sample_rows(sample) -> list[tuple]:
    return [tuple(row) for row in sample.documents.select("doc_id", "text").collect()]
