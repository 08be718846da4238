"""End-to-end tests that CLI commands write output that other commands can read."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from creaseline.llm.cli import main
from creaseline.llm.corpus import get_tokenizer_path
from tests.llm.texts import prose


@pytest.fixture
def table(tmp_path):
    def write_table(name: str, **columns: list) -> Path:
        pq.write_table(pa.table(columns), tmp_path / name)
        return tmp_path / name

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name: str, *args: object) -> Path:
        main([name, *map(str, args), str(tmp_path / name)])
        return tmp_path / name

    return run_command


def read_sorted_rows(path: Path, *columns: str) -> list[tuple]:
    rows = pq.read_table(path, columns=list(columns) or None).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def test_chained_commands_clean_documents(table, run):
    clean_text = prose("clean", 60)
    benchmark_text = prose("test item", 6)
    # The email address is made up for the test.
    texts = [
        clean_text,
        clean_text,
        f"{prose(3, 50)} {benchmark_text}",
        None,
        f"{prose(5, 50)} al@example.org",
    ]
    docs = table("docs", doc_id=range(5), text=texts, site=["a"] * 5, n_chars=[0] * 5)
    docs = run(
        "drop-junk", "--stratum", "site", docs, table("labels", doc_id=[0], quality=[1])
    )
    items = table("items", item_id=[1], text=[f"{benchmark_text} and so on"])
    docs = run(
        "mask", run("decontaminate", "--window", 6, run("drop-copies", docs), items)
    )
    masked_text = f"{prose(5, 50)} [EMAIL]"
    assert read_sorted_rows(docs) == [
        (0, clean_text, "a", len(clean_text)),
        (4, masked_text, "a", len(masked_text)),
    ]


def test_converts_pages_to_sharded_sequences(table, run):
    unique_texts = [prose(n, 20) for n in range(2)]
    shared_text = prose("wire report", 12)
    html = [
        f"<nav>Home</nav><article><p>{text} {shared_text}</p></article>"
        for text in unique_texts
    ]
    pages = table(
        "pages", page_id=[0, 1], url=["//a.example", "//b.example"], html=html
    )
    docs = run("cut-repeats", "--window", 12, run("extract", pages))
    assert read_sorted_rows(docs, "doc_id", "text") == list(enumerate(unique_texts))

    shards = run("shard", "--shards", 2, "--key", "sequence_id", run("pack", docs))
    ((token_ids, starts),) = read_sorted_rows(shards, "ids", "starts")
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    chunks = np.split(np.frombuffer(token_ids, "<u4"), starts[1:])
    assert sorted(tokenizer.decode(chunk[:-1].tolist()) for chunk in chunks) == sorted(
        unique_texts
    )


@pytest.mark.parametrize(
    ("name", "of_odd_text"), [("score-quality", 0), ("score-toxicity", 1)]
)
def test_model_fitted_on_one_corpus_scores_another(table, run, name, of_odd_text):
    # The insult is made up for the test.
    texts = [prose(n, 30) + " grumblewart" * 8 * (n % 2) for n in range(202)]
    is_toxic = np.arange(200) % 2
    train_docs = table("labelled", doc_id=range(200), text=texts[:200])
    labels = table("labels", doc_id=range(200), quality=1 - is_toxic, toxic=is_toxic)
    unseen_docs = table("fresh", doc_id=[900, 901], text=texts[200:])
    scores = read_sorted_rows(run(name, "--fit-on", train_docs, unseen_docs, labels))
    assert [round(score) for _, score in scores] == [1 - of_odd_text, of_odd_text]


def test_invalid_arguments_exit_before_writing(table, run, tmp_path):
    docs = table("mask", doc_id=[1], text=["kept"])
    with pytest.raises(SystemExit, match="exists already"):
        run("mask", docs)
    with pytest.raises(SystemExit, match="PATH_NOT_FOUND"):
        run("extract", tmp_path / "absent")
    with pytest.raises(SystemExit):
        run("cut-repeats", "--window", 0, docs)
    assert list(tmp_path.iterdir()) == [docs]
    assert read_sorted_rows(docs) == [(1, "kept")]
