"""Builders for test feeds. All names, scores and data errors are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from creaseline.sources import feeds

FEED_SCHEMAS = {
    "raw_matches": feeds.MATCHES_SCHEMA,
    "raw_deliveries": feeds.DELIVERIES_SCHEMA,
    "match_files": feeds.SOURCE_FILES_SCHEMA,
    "delivery_files": feeds.SOURCE_FILES_SCHEMA,
    "player_updates": feeds.PLAYER_UPDATES_SCHEMA,
    "team_updates": feeds.TEAM_UPDATES_SCHEMA,
    "venue_updates": feeds.VENUE_UPDATES_SCHEMA,
}
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
DAY = date(2020, 4, 18)


def write_feeds(output_dir: Path, **tables: list[dict]) -> str:
    """Write all seven feeds as Parquet. Sequence numbers default to the 1-based row position."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in FEED_SCHEMAS.items():
        columns = [column.split() for column in schema_ddl.split(",")]
        schema = pa.schema(
            [(column, ARROW_TYPES[sql_type]) for column, sql_type in columns]
        )
        rows = [
            {schema.names[0]: n} | row for n, row in enumerate(tables.get(name, []), 1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def match(match_id: int | None = 1, **overrides) -> dict:
    """Build a valid match row. By default, the Reds win."""
    return {
        "match_id": match_id,
        "season": "2020",
        "match_date": DAY,
        "venue": "Oval",
        "city": "Northam",
        "team1": "Reds",
        "team2": "Blues",
        "toss_winner": "Reds",
        "toss_decision": "bat",
        "winner": "Reds",
        "load_date": DAY,
    } | overrides


def ball(match_id: int | None = 1, runs: int = 0, **overrides) -> dict:
    """Build a valid delivery row. By default, Cy bowls to Ash, who scores ``runs``."""
    return {
        "match_id": match_id,
        "inning": 1,
        "over_num": 0,
        "ball_num": 1,
        "batting_team": "Reds",
        "bowling_team": "Blues",
        "batter": "Ash",
        "non_striker": "Bo",
        "bowler": "Cy",
        "batsman_runs": runs,
        "total_runs": runs,
        "load_date": DAY,
    } | overrides


class EdgeCaseFeeds:
    """Generate low-cardinality random feeds with many ties, duplicates, blanks and corrections.

    The data is skewed: a third of the deliveries belong to one match and a third to one batter.
    Runs can be negative or very large, and some names sort differently by code point than by
    UTF-16 code unit.
    """

    BAT = "\N{CRICKET BAT AND BALL}"
    TEAMS = [
        "Reds",
        "Blues",
        "Grüns",
        "Gru\N{COMBINING DIAERESIS}ns",
        "\N{FULLWIDTH LATIN CAPITAL LETTER R}eds",
        f"{BAT} XI",
        'The "A", B',
    ]
    VENUES = ["Oval", "Oval", "oval", "Park, East", "V" * 151]
    CITIES = ["Northam", "Aston", "Åre"]
    PLAYERS = [
        "Guest Player",
        "guest player",
        "QX Tervalokh",
        "QX. Tervalokh",
        "QX Tervalok",
        "A René",
        "A Rene\N{COMBINING ACUTE ACCENT}",
        "A Rene",
        f"A {BAT}ene",
        "O'Neil \\ Jr",
        " ",
        ".",
        "Bo",
        "B",
        "Cy",
        "P" * 101,
    ]
    KINDS = [
        "caught",
        "Bowled",
        "LBW",
        "run out",
        "stumped",
        "Caught And Bowled",
        "k" * 41,
    ]
    SEASONS = [
        "2023",
        "2023/24",
        " 2024 ",
        "2024/25",
        "2024",
        "2022",
        "TBC",
        "20.5",
        "/24",
    ]
    ARRIVALS = [
        date(2023, 5, 31),
        date(2023, 6, 1),
        date(2023, 6, 30),
        date(2023, 7, 1),
        date(2023, 7, 30),
        date(2024, 6, 30),
        date(2024, 7, 1),
        date(2024, 7, 31),
    ]
    MATCH_IDS = [0, -7, *(2**53 + n for n in range(1, 110))]
    # Header aliases mapped to their source fields. Alias values conflict with the canonical columns.
    OTHER_HEADERS = {
        "id": "match_id",
        "over": "over_num",
        "ball": "ball_num",
        "batsman": "bowler",
        "batter_runs": "total_runs",
        "extras": "byes",
        "wide_runs": "noballs",
        "noball_runs": "wides",
        "bye_runs": "legbyes",
        "legbye_runs": "byes",
        "ID": "inning",
    }
    UNREADABLE = ["four", "1.5", "1e2", "2021-02-30", "2021-2-3", "Na", "9" * 20]

    def __init__(self, seed: int = 1):
        self.random = random.Random(seed)

    def write(self, output_dir: Path) -> str:
        return write_feeds(
            output_dir,
            raw_matches=[self.match() for _ in range(260)],
            raw_deliveries=self.with_copies("entry_no", self.ball, 5000),
            match_files=[self.match_file() for _ in range(12)],
            delivery_files=[self.delivery_file() for _ in range(24)],
            player_updates=self.with_copies("update_no", self.player_update, 90),
            team_updates=self.with_copies("update_no", self.team_update, 24),
            venue_updates=self.with_copies("update_no", self.venue_update, 30),
        )

    def pick(self, values, missing_rate: float = 0.05):
        """Return a random value or, at ``missing_rate``, a null (null or empty for strings)."""
        if self.random.random() >= missing_rate:
            return self.random.choice(values)
        return self.random.choice([None, ""]) if isinstance(values[0], str) else None

    def skewed(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.pick(values, 0.03)

    def day(self) -> date | None:
        return self.pick([date(2023, 12, 1) + timedelta(days=4 * n) for n in range(14)])

    def with_copies(self, sequence_col: str, row_factory, num_rows: int) -> list[dict]:
        rows = [
            row_factory() | {sequence_col: sequence_no}
            for sequence_no in range(num_rows)
        ]
        rows += self.random.sample(rows, num_rows // 10)
        self.random.shuffle(rows)
        return rows

    def match(self) -> dict:
        teams = [self.pick(self.TEAMS), self.pick(self.TEAMS)]
        return {
            "match_id": self.pick(self.MATCH_IDS),
            "season": self.pick(self.SEASONS),
            "match_date": self.day(),
            "venue": self.pick(self.VENUES),
            "city": self.pick(self.CITIES, 0.3),
            "team1": teams[0],
            "team2": teams[1],
            "toss_winner": self.pick(["Nobodies", *teams * 6]),
            "toss_decision": self.pick(["bat", "bat", "field", "field first"]),
            "winner": self.pick(["Nobodies", "Reds", *teams * 8]),
            "win_by_runs": self.pick([0, 1, 2, 9, -3]),
            "win_by_wickets": self.pick([0, 3, 4]),
            "player_of_match": self.pick([*self.PLAYERS, "Sub"]),
            "load_date": self.random.choice(self.ARRIVALS),
        }

    def ball(self) -> dict:
        start = datetime(2023, 12, 31, 22, tzinfo=timezone.utc)
        timestamps = [
            start + timedelta(minutes=5 * n, microseconds=n % 5 // 4) for n in range(70)
        ]
        return {
            "match_id": self.skewed(self.MATCH_IDS),
            "inning": self.pick([1, 1, 1, 2, 2, 2, 3, 0], 0.02),
            "over_num": self.pick([-1, 0, 0, 5, 6, 9, 10, 14, 15, 19, 20], 0.02),
            "ball_num": self.pick(range(-1, 9), 0.02),
            "batting_team": self.pick([*self.TEAMS, "Nobodies", "Others"]),
            "bowling_team": self.pick(["Reds", "Nobodies"]),
            "batter": self.skewed(self.PLAYERS),
            "non_striker": self.pick(self.PLAYERS, 0.5),
            "bowler": self.skewed(self.PLAYERS[2:]),
            "batsman_runs": self.pick([0, 0, 1, 1, 2, 4, 6] * 20 + [-1, -300, 1100]),
            "extra_runs": self.pick([0, 0, 1, -1]),
            "total_runs": self.pick([0, 0, 1, 2, 4, 7, -5]),
            **{
                extra: self.pick([0] * 12 + [1, -1], 0.2)
                for extra in ("wides", "noballs")
            },
            **{
                extra: self.pick([0] * 6 + [1, 4], 0.2) for extra in ("byes", "legbyes")
            },
            "is_wicket": self.pick([0] * 12 + [1, 2], 0.2),
            "dismissal_kind": self.pick(self.KINDS, 0.3),
            "player_dismissed": self.pick([*self.PLAYERS, "Sub"], 0.85),
            "fielder": self.pick([*self.PLAYERS, "Sub"], 0.6),
            "bowled_at": self.pick(timestamps),
            "load_date": self.random.choice(self.ARRIVALS),
        }

    def player_update(self) -> dict:
        return {
            "player_name": self.pick([*self.PLAYERS[:-2], "Never Plays"]),
            "valid_from": self.day(),
            "country": self.pick(["Ruritania"], 0.2),
            "batting_style": self.pick(["Left hand", *["Right hand"] * 4]),
            "bowling_style": self.pick(["Spin", *["Fast"] * 4]),
            "player_role": self.pick(["WK", *["Bowler"] * 3]),
            "dob": self.pick([date(1990, 3, 31), *[date(1990, 4, 1)] * 3]),
            "retired": self.pick([True, False, False], 0.3),
        }

    def team_update(self) -> dict:
        return {
            "team_name": self.pick([*self.TEAMS[:-2], "New Club"]),
            "valid_from": self.day(),
            "former_name": self.pick([*self.TEAMS, "Old Club"], 0.7),
            "short_name": self.pick(["A", "B"], 0.3),
            "home_city": self.pick(self.CITIES, 0.3),
            "home_ground": self.pick(self.VENUES, 0.2),
            "founded_year": self.pick([1880, 1999], 0.3),
        }

    def venue_update(self) -> dict:
        return {
            "venue_name": self.pick([*self.VENUES[:3], "Unused"]),
            "city": self.pick(self.CITIES[:2], 0.3),
            "country": self.pick(["Ruritania", "Elbonia"], 0.5),
            "capacity": self.pick([0, 300, 9000], 0.5),
            "pitch_type": self.pick(["Batting", "Bowling"], 0.5),
        }

    def match_file(self) -> dict:
        header_to_field = {name: name for name in self.match() if name != "match_date"}
        return self.csv_file(
            self.match, header_to_field | {"id": "match_id", "date": "match_date"}, 20
        )

    def delivery_file(self) -> dict:
        header_to_field = {name: name for name in self.ball()} | self.OTHER_HEADERS
        return self.csv_file(self.ball, header_to_field, 40)

    def csv_file(
        self, row_factory, header_to_field: dict[str, str], max_rows: int
    ) -> dict:
        """Build a CSV file with most columns in random order and deliberately malformed rows."""
        header = self.random.sample(
            list(header_to_field), len(header_to_field) - self.random.randrange(6)
        )
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=self.random.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _ in range(self.random.choice([0, *[max_rows] * 5])):
            row = row_factory()
            cells = [self.csv_cell(row[header_to_field[name]]) for name in header]
            malformed_rows = [[], cells[:-3], [*cells, "surplus"]]
            writer.writerow(self.random.choice(malformed_rows + [cells] * 12))
        content = buffer.getvalue()
        csv_text = self.random.choice([content, content.rstrip("\r\n")])
        return {
            "file_name": self.random.choice(["a.csv", "../b.csv"]),
            "csv_text": csv_text,
        }

    def csv_cell(self, value) -> str:
        if value is None:
            return self.random.choice(["", "NA", "#N/A N/A", "-1.#IND", "null"])
        if self.random.random() < 0.02:
            return self.random.choice(self.UNREADABLE)
        return (
            f"{value}.0"
            if isinstance(value, int) and self.random.random() < 0.2
            else str(value)
        )
