"""Prepare a text corpus step by step. Each command turns a Parquet table into a new one."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm import (
    packing,
    pii,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    toxicity,
)
from creaseline.llm.corpus import EOS_TOKEN_ID, SEQUENCE_LENGTH, get_tokenizer_path
from creaseline.llm.decontamination import find_benchmark_passages
from creaseline.llm.extraction import extract_main_text
from creaseline.llm.frames import filter_preserving_schema, refresh_char_count
from creaseline.llm.substrings import remove_repeated_passages
from creaseline.llm.tokens import tokenize_and_chunk
from creaseline.session import build_session
from creaseline.sources.folders import Folder


def extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Turn web pages into documents that hold their main text, numbered as the pages are."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def drop_junk(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that pass the quality rules, as certified on the labelled ones."""
    labels = docs.sparkSession.read.parquet(args.labels)
    return filter_preserving_schema(
        docs,
        lambda rows: quality_rules.filter_by_quality_rules(rows, labels, args.stratum),
        args.stratum,
    )


def score_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Give each doc_id a score from 0 for junk to 1 for good text."""
    model = quality_model.fit_quality_model(
        *_load_training_data(docs, args), args.metadata
    )
    return quality_model.score_quality(docs, model).select("doc_id", "score")


def score_toxicity(docs: DataFrame, args: Namespace) -> DataFrame:
    """Give each doc_id a score: the probability that its text is toxic."""
    model = toxicity.fit_toxicity_model(*_load_training_data(docs, args))
    return toxicity.score_toxicity(docs, model).select("doc_id", "score")


def drop_copies(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the lowest doc_id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, args.shingle, args.distance)


def cut_repeats(docs: DataFrame, args: Namespace) -> DataFrame:
    """Cut every passage that occurs twice, and say where the cuts were."""
    return remove_repeated_passages(docs, args.window)


def decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that quote no benchmark item."""
    items = docs.sparkSession.read.parquet(args.benchmark)
    is_clean = F.size("hit_words") == 0
    return filter_preserving_schema(
        docs,
        lambda rows: find_benchmark_passages(rows, items, args.window).filter(is_clean),
    )


def mask(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return refresh_char_count(pii.mask_pii(docs, pii.fit_span_model(docs)))


def pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenise the documents and pack them into one row of ids per training sequence."""
    pieces = tokenize_and_chunk(
        docs, args.tokenizer or get_tokenizer_path(), args.tokens, args.end_id
    )
    return packing.assemble_sequences(packing.pack_best_fit(pieces, args.tokens))


def shard(rows: DataFrame, args: Namespace) -> None:
    """Deal documents or sequences into folders whose row counts are at most one apart."""
    sharding.write_shards(
        sharding.assign_shards(rows, args.shards, args.key), args.output
    )


def build_parser() -> ArgumentParser:
    """One subcommand for each function above."""
    parser = ArgumentParser(prog="python -m creaseline.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *tables: str, **sizes: int) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        about = action.__doc__
        added = commands.add_parser(name, help=about, description=about)
        added.set_defaults(action=action)
        for path in ("input", *tables, "output"):
            added.add_argument(path)
        for option, size in sizes.items():
            added.add_argument(
                f"--{option}", type=_positive, default=size, help=f"default: {size}"
            )
        return added

    command(extract)
    rules = command(drop_junk, "labels")
    rules.add_argument(
        "--stratum", default="lang", help="each of its values has its own cutoffs"
    )
    quality = command(score_quality, "labels")
    toxic = command(score_toxicity, "labels")
    quality.add_argument(
        "--metadata", action="append", default=[], help="a column to learn from"
    )
    for scorer in (quality, toxic):
        scorer.add_argument(
            "--fit-on", help="the labelled documents (default: the input)"
        )
    copies = command(drop_copies, shingle=4)
    copies.add_argument(
        "--distance", type=int, choices=range(64), default=4, metavar="BITS"
    )
    command(cut_repeats, window=35)
    command(decontaminate, "benchmark", window=10)
    command(mask)
    packer = command(pack, tokens=SEQUENCE_LENGTH)
    packer.add_argument(
        "--tokenizer", help="its JSON file (default: the one in TOKENIZER_DIR)"
    )
    packer.add_argument(
        "--end-id", type=int, default=EOS_TOKEN_ID, help="ends each document"
    )
    command(shard, shards=24).add_argument(
        "--key", default="doc_id", help="default: doc_id"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active session if there is one. No output is ever overwritten."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    # Spark would notice this only after hours of fitting and searching.
    if Folder(spark, args.output).exists():
        raise SystemExit(f"{args.output} exists already")
    try:
        result = args.action(spark.read.parquet(args.input), args)
        if result is not None:
            result.write.parquet(args.output)
    except (AnalysisException, FileNotFoundError) as error:
        raise SystemExit(str(error)) from error


def _load_training_data(
    docs: DataFrame, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    read = docs.sparkSession.read
    return read.parquet(args.fit_on) if args.fit_on else docs, read.parquet(args.labels)


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text} is not a whole number above 0")
    return int(text)
