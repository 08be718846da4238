"""Entry points that ingest CSV files and publish to a database from a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.functions.columns import aliased_columns, normalize_numeric_types
from creaseline.functions.cricket import run_rate
from creaseline.plans.innings import INNINGS_MEASURES
from creaseline.plans.scorebook import read_scorebook
from creaseline.session import materialize_checkpoint, create_scratch_folder
from creaseline.sources import csv_feeds
from creaseline.sources.csv_files import CsvFiles
from creaseline.sources.feeds import Feeds
from creaseline.sources.inbox import unpack_csv_files


def read_matches_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack incoming match CSVs and parse them into typed rows, tolerating header differences."""
    csv_dir = unpack_csv_files(
        Feeds(spark, data_dir).match_files, create_scratch_folder(spark, "matches")
    )
    return csv_feeds.read_matches(CsvFiles(spark, csv_dir)).drop(
        *csv_feeds.LINEAGE_COLUMNS
    )


def read_deliveries_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack incoming delivery CSVs and parse them into typed rows with a reject reason."""
    csv_dir = unpack_csv_files(
        Feeds(spark, data_dir).delivery_files,
        create_scratch_folder(spark, "deliveries"),
    )
    return csv_feeds.read_deliveries(CsvFiles(spark, csv_dir)).drop(
        *csv_feeds.LINEAGE_COLUMNS
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected columns in each incoming file before loading."""
    feeds = Feeds(spark, data_dir)
    match_headers = _extract_headers("matches", feeds.match_files)
    delivery_headers = _extract_headers("deliveries", feeds.delivery_files)
    return csv_feeds.validate_headers(match_headers, csv_feeds.MATCH_LAYOUT).union(
        csv_feeds.validate_headers(delivery_headers, csv_feeds.DELIVERY_LAYOUT)
    )


def _extract_headers(file_kind: str, source_files: DataFrame) -> DataFrame:
    first_line = r"trim(TRAILING '\r' FROM substring_index(csv_text, '\n', 1))"
    return source_files.selectExpr(
        f"'{file_kind}' AS file_kind", "file_no", f"split({first_line}, ',') AS header"
    )
