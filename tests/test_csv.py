"""Test CSV ingestion against a row-by-row reference parser built on Python's ``csv``."""

import csv
import gzip
import io
import random
import re
import zlib
from datetime import date
from itertools import zip_longest

import pyarrow.parquet as pq
import pytest

from creaseline.plans.exchange import queries
from creaseline.sources import csv_feeds
from creaseline.sources.csv_files import MISSING_VALUES, LINEAGE_COLUMNS, CsvFiles
from creaseline.sources.inbox import unpack_csv_files
from tests.compare import assert_same_rows, rows_of, select

RUNS = {"batsman_runs": ["batter_runs"], "extra_runs": ["extras"], "total_runs": []}
EXTRAS = {
    "is_wide": "wide",
    "is_no_ball": "noball",
    "is_bye": "bye",
    "is_leg_bye": "legbye",
}


def read_csv_records(data_dir: str, table: str):
    for file in (
        pq.read_table(f"{data_dir}/{table}.parquet").sort_by("file_no").to_pylist()
    ):
        header, *rows = csv.reader(io.StringIO(file["csv_text"], newline=""))
        for fields in filter(None, rows):
            values = [None if field in MISSING_VALUES else field for field in fields]
            yield file["file_no"], dict(zip_longest(header, values))


def cell(record: dict, *aliases: str, absent: str | None = None) -> str | None:
    return next((record[name] for name in aliases if name in record), absent)


def number(text: str | None) -> int | None:
    integer_match = re.fullmatch(r"(-?\d{1,18})(\.0+)?", text or "")
    return int(integer_match[1]) if integer_match else None


def day(text: str | None) -> date | None:
    try:
        return date.fromisoformat(text)
    except (TypeError, ValueError):
        return None


def reference_matches(data_dir: str):
    for file_no, row in read_csv_records(data_dir, "match_files"):
        match_id = number(cell(row, "id", "match_id"))
        string_cols = (
            "venue",
            "city",
            "team1",
            "team2",
            "toss_winner",
            "toss_decision",
            "winner",
        )
        yield {
            "file_no": file_no,
            "match_id": match_id,
            "season": number((row.get("season") or "").split("/")[0].strip()),
            "match_date": day(row.get("date")),
            **{name: row.get(name) for name in string_cols},
            **{
                name: number(row.get(name)) or 0
                for name in ("win_by_runs", "win_by_wickets")
            },
            "player_of_match": row.get("player_of_match"),
            "rejected": match_id is None,
        }


def reference_deliveries(data_dir: str):
    for file_no, row in read_csv_records(data_dir, "delivery_files"):
        position = {
            "match_id": number(cell(row, "match_id", "id")),
            "inning": number(cell(row, "inning", absent="1")),
            "over_num": number(cell(row, "over", absent="0")),
            "ball_num": number(cell(row, "ball", absent="1")),
        }
        batter = cell(row, "batter", "batsman")
        bowler = row.get("bowler")
        runs = {
            name: number(cell(row, name, *aliases) or "0")
            for name, aliases in RUNS.items()
        }
        required = {
            "position": position.values(),
            "player": (batter, bowler),
            "runs": runs.values(),
        }
        yield {
            "file_no": file_no,
            **position,
            **{name: row.get(name) for name in ("batting_team", "bowling_team")},
            "batter": batter,
            "non_striker": row.get("non_striker"),
            "bowler": bowler,
            **runs,
            **{
                flag: any(
                    number(row.get(name)) for name in (f"{extra}s", f"{extra}_runs")
                )
                for flag, extra in EXTRAS.items()
            },
            "is_wicket": bool(
                number(row.get("is_wicket")) or row.get("player_dismissed")
            ),
            **{
                name: row.get(name)
                for name in ("dismissal_kind", "player_dismissed", "fielder")
            },
            "reject_reason": next(
                (reason for reason, values in required.items() if None in values), None
            ),
        }


def assert_parsed_rows(result, expected):
    expected = list(expected)
    assert result.columns == list(expected[0])
    assert_same_rows(result, [tuple(row.values()) for row in expected])


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_read_matches_csv(spark, data_dir):
    assert_parsed_rows(
        queries.read_matches_csv(spark, data_dir), reference_matches(data_dir)
    )


def test_read_deliveries_csv(spark, data_dir):
    assert_parsed_rows(
        queries.read_deliveries_csv(spark, data_dir), reference_deliveries(data_dir)
    )


def test_reads_files_split_across_partitions(spark, awkward, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    input_dir = unpack_csv_files(awkward.delivery_files, str(tmp_path / "sent files"))
    deliveries = csv_feeds.read_deliveries(CsvFiles(spark, input_dir))
    assert_parsed_rows(
        deliveries.drop(*LINEAGE_COLUMNS), reference_deliveries(awkward.folder)
    )


def test_reads_single_file_with_byte_order_mark(spark, tmp_path, caplog):
    path = tmp_path / "matches.csv"
    path.write_text('id,venue\n0,"The ""Old"" Oval, East"\n', encoding="utf-8-sig")
    matches = csv_feeds.read_matches(CsvFiles(spark, str(path)))
    assert rows_of(matches.select("match_id", "venue")) == [(0, 'The "Old" Oval, East')]
    assert "Column win_by_runs is defaulted in 1 file(s)" in caplog.text
    assert "Column team1 is missing in 1 file(s)" in caplog.text


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_rows_match_across_codecs_newlines_and_splits(
    spark, tmp_path, configure, ending, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    lines = [
        "venue,id",
        *(f"Oval,{match_id}" for match_id in range(200)),
        "",
        "venue,id",
    ]
    content = ending.join(lines).encode("utf-8-sig")
    (tmp_path / "1.csv").write_bytes(content)
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(content))
    (tmp_path / "3.csv.deflate").write_bytes(zlib.compress(content))
    matches = csv_feeds.read_matches(CsvFiles(spark, str(tmp_path)))
    expected = [
        (file_no, match_id) for file_no in (1, 2, 3) for match_id in [*range(200), None]
    ]
    assert_same_rows(matches.select("file_no", "match_id"), expected)


def test_reads_header_without_scanning_entire_file(spark, tmp_path):
    # The archive is deliberately truncated, so a full read would fail.
    header = ["id", "x" * 10_000]
    padding = random.Random(0).randbytes(2_000_000).hex()
    archive = gzip.compress(f"{','.join(header)}\n{padding}".encode())
    (tmp_path / "new file.csv.gz").write_bytes(archive[:-1000])
    assert CsvFiles(spark, str(tmp_path)).headers().first().header == header


def test_reads_mix_of_compressed_plain_and_empty_files(spark, tmp_path):
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(b"venue,id\r\nOval,7\r\n"))
    (tmp_path / "2.csv").write_text("id,venue\n8,Park")
    (tmp_path / "3.csv").touch()
    matches = csv_feeds.read_matches(CsvFiles(spark, str(tmp_path)))
    result = matches.select("file_no", "match_id", "venue")
    assert_same_rows(result, [(1, 7, "Oval"), (2, 8, "Park")])
