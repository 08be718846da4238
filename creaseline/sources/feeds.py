"""Raw feed tables, which may contain duplicates, corrections and missing data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MATCHES_SCHEMA = """
    row_no BIGINT, match_id BIGINT, season STRING, match_date DATE, venue STRING, city STRING,
    team1 STRING, team2 STRING, toss_winner STRING, toss_decision STRING, winner STRING,
    win_by_runs BIGINT, win_by_wickets BIGINT, player_of_match STRING, load_date DATE
"""
DELIVERIES_SCHEMA = """
    entry_no BIGINT, match_id BIGINT, inning BIGINT, over_num BIGINT, ball_num BIGINT,
    batting_team STRING, bowling_team STRING, batter STRING, non_striker STRING, bowler STRING,
    batsman_runs BIGINT, extra_runs BIGINT, total_runs BIGINT,
    wides BIGINT, noballs BIGINT, byes BIGINT, legbyes BIGINT,
    is_wicket BIGINT, dismissal_kind STRING, player_dismissed STRING, fielder STRING,
    remark STRING, bowled_at TIMESTAMP, load_date DATE
"""
SOURCE_FILES_SCHEMA = "file_no BIGINT, file_name STRING, csv_text STRING"
PLAYER_UPDATES_SCHEMA = """
    update_no BIGINT, player_name STRING, valid_from DATE, country STRING, batting_style STRING,
    bowling_style STRING, player_role STRING, dob DATE, retired BOOLEAN
"""
TEAM_UPDATES_SCHEMA = """
    update_no BIGINT, team_name STRING, valid_from DATE, former_name STRING, short_name STRING,
    home_city STRING, home_ground STRING, founded_year BIGINT
"""
VENUE_UPDATES_SCHEMA = """
    update_no BIGINT, venue_name STRING, city STRING, country STRING, capacity BIGINT,
    pitch_type STRING
"""


def conform_to_deliveries_schema(df: DataFrame) -> DataFrame:
    """Conform ``df`` to ``DELIVERIES_SCHEMA``, filling missing columns with null."""
    return df.to(StructType.fromDDL(DELIVERIES_SCHEMA))


@dataclass(frozen=True)
class Feeds:
    """Reader for a directory that stores each feed as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def matches(self) -> DataFrame:
        """Raw matches, sequenced by ``row_no``. ``match_id`` may be duplicated or null."""
        return self._read("raw_matches", MATCHES_SCHEMA)

    @property
    def deliveries(self) -> DataFrame:
        """Raw scorer entries. Duplicates share an ``entry_no``; corrections have a higher one."""
        return self._read("raw_deliveries", DELIVERIES_SCHEMA)

    @property
    def match_files(self) -> DataFrame:
        """Raw match CSV files, one row per file."""
        return self._read("match_files", SOURCE_FILES_SCHEMA)

    @property
    def delivery_files(self) -> DataFrame:
        """Raw ball-by-ball CSV files, one row per file."""
        return self._read("delivery_files", SOURCE_FILES_SCHEMA)

    @property
    def player_updates(self) -> DataFrame:
        """Player registry change records, each a full snapshot of the profile."""
        return self._read("player_updates", PLAYER_UPDATES_SCHEMA)

    @property
    def team_updates(self) -> DataFrame:
        """Team registry change records, each a full snapshot of the profile."""
        return self._read("team_updates", TEAM_UPDATES_SCHEMA)

    @property
    def venue_updates(self) -> DataFrame:
        """Partial updates from venue inspections. Null means the attribute was not reported."""
        return self._read("venue_updates", VENUE_UPDATES_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
