"""The warehouse schema: five dimensions, two fact tables, and the quarantine tables.

Tables are denormalized, storing the source name next to each surrogate key. Dictionary encoding
makes this nearly free, and reports never need to shuffle deliveries to join a dimension. It also
supports late-arriving dimension members: a failed lookup leaves the key null but keeps the name,
so the key is resolved on read once a later load adds the member.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from creaseline.functions.columns import aliased_columns
from creaseline.operators.joins import null_safe_join
from creaseline.plans.innings import MATCH_ATTRIBUTES
from creaseline.plans.scorebook import Scorebook
from creaseline.plans.staging import deduplicate_venues
from creaseline.plans.warehouse.storage import (
    BallTable,
    InningsTable,
    HashKeyedDimension,
)
from creaseline.sources import feeds
from creaseline.sources.folders import Folder
from creaseline.sources.keyed_tables import RestatableTable
from creaseline.sources.tables import StoredTable

DIM_DATE_SCHEMA = """
    date_key BIGINT, full_date DATE, day_of_week BIGINT, day_name STRING, day_of_month BIGINT,
    month_num BIGINT, month_name STRING, quarter BIGINT, year BIGINT, league_season BIGINT,
    is_weekend BOOLEAN
"""
DIM_VENUE_SCHEMA = """
    venue_key BIGINT, venue_name STRING, city STRING, country STRING, capacity BIGINT,
    pitch_type STRING
"""
DIM_TEAM_SCHEMA = """
    team_key BIGINT, team_name STRING, valid_from DATE, valid_to DATE, is_current BOOLEAN,
    short_name STRING, home_city STRING, home_ground STRING, founded_year BIGINT
"""
DIM_PLAYER_SCHEMA = """
    player_key BIGINT, player_name STRING, valid_from DATE, valid_to DATE, is_current BOOLEAN,
    country STRING, batting_style STRING, bowling_style STRING, player_role STRING, dob DATE
"""
DIM_MATCH_SCHEMA = """
    match_key BIGINT, date_key BIGINT, venue_key BIGINT, team1_key BIGINT, team2_key BIGINT,
    toss_winner_key BIGINT, winner_key BIGINT, player_of_match_key BIGINT,
    match_id BIGINT, match_date DATE, venue_name STRING, team1 STRING, team2 STRING,
    toss_winner STRING, winner STRING, player_of_match STRING,
    season BIGINT, match_type STRING, toss_decision STRING, win_by_runs BIGINT,
    win_by_wickets BIGINT, dl_applied BOOLEAN, row_no BIGINT, load_date DATE
"""
FACT_DELIVERIES_SCHEMA = """
    delivery_key BIGINT, match_key BIGINT, date_key BIGINT, venue_key BIGINT,
    batting_team_key BIGINT, bowling_team_key BIGINT, batter_key BIGINT, bowler_key BIGINT,
    non_striker_key BIGINT, player_dismissed_key BIGINT, fielder_key BIGINT,
    match_id BIGINT, match_date DATE, venue_name STRING,
    batting_team STRING, bowling_team STRING, batter STRING, bowler STRING,
    non_striker STRING, player_dismissed STRING, fielder STRING,
    inning BIGINT, over_num BIGINT, ball_num BIGINT, phase STRING,
    batsman_runs BIGINT, extra_runs BIGINT, total_runs BIGINT,
    is_wide BOOLEAN, is_no_ball BOOLEAN, is_bye BOOLEAN, is_leg_bye BOOLEAN, is_legal BOOLEAN,
    is_boundary_four BOOLEAN, is_boundary_six BOOLEAN, is_wicket BOOLEAN, dismissal_kind STRING,
    entry_no BIGINT, load_date DATE, stream_id STRING, season BIGINT
"""
FACT_MATCH_INNINGS_SCHEMA = """
    innings_key BIGINT,
    match_key BIGINT, date_key BIGINT, batting_team_key BIGINT, bowling_team_key BIGINT,
    match_id BIGINT, match_date DATE, season BIGINT, venue_name STRING,
    inning BIGINT, batting_team STRING, bowling_team STRING,
    balls BIGINT, total_runs BIGINT, total_wickets BIGINT, extras BIGINT,
    powerplay_runs BIGINT, middle_runs BIGINT, death_runs BIGINT,
    total_overs DECIMAL(18, 1), run_rate DECIMAL(18, 2)
"""
REJECTED_MATCHES_SCHEMA = f"{feeds.MATCHES_SCHEMA}, reason STRING"
REJECTED_DELIVERIES_SCHEMA = (
    f"{feeds.DELIVERIES_SCHEMA}, stream_id STRING, reason STRING"
)
REJECTED_LINES_SCHEMA = "entry_no BIGINT, file_name STRING, line STRING, reason STRING"

# Team and player roles, per table, whose foreign keys may be unresolved at write time.
NULLABLE_KEY_ROLES = {
    "dim_match": (("toss_winner", "winner"), ("player_of_match",)),
    "fact_deliveries": (
        ("batting_team", "bowling_team"),
        ("player_dismissed", "fielder"),
    ),
}


class Warehouse(Scorebook):
    """The warehouse tables under one root directory, which reports can query directly."""

    def __init__(self, spark: SparkSession, root: str):
        def make_table(name: str, schema: str) -> StoredTable:
            return StoredTable(spark, f"{root}/{name}", schema)

        def make_dimension(
            entity: str, schema: str, *extra_key_columns: str
        ) -> HashKeyedDimension:
            natural_key = [f"{entity}_name", *extra_key_columns]
            return HashKeyedDimension(
                spark, f"{root}/dim_{entity}", schema, f"{entity}_key", natural_key
            )

        def make_match_keyed_table(name: str, schema: str) -> RestatableTable:
            key = ["match_id"]
            return RestatableTable(
                spark, f"{root}/{name}", schema, sort_by=key, looked_up_by=key
            )

        self.spark = spark
        self.dim_date = make_table("dim_date", DIM_DATE_SCHEMA)
        self.dim_venue = make_dimension("venue", DIM_VENUE_SCHEMA, "city")
        self.dim_team = make_dimension("team", DIM_TEAM_SCHEMA)
        self.dim_player = make_dimension("player", DIM_PLAYER_SCHEMA)
        self.dim_match = make_match_keyed_table("dim_match", DIM_MATCH_SCHEMA)
        self.fact_deliveries = BallTable(
            spark, f"{root}/fact_deliveries", FACT_DELIVERIES_SCHEMA
        )
        self.fact_match_innings = InningsTable(
            spark, f"{root}/fact_match_innings", FACT_MATCH_INNINGS_SCHEMA
        )
        self.dim_player_history = make_table("dim_player_history", DIM_PLAYER_SCHEMA)
        self.rejected_matches = make_match_keyed_table(
            "rejected_matches", REJECTED_MATCHES_SCHEMA
        )
        self.rejected_deliveries = make_match_keyed_table(
            "rejected_deliveries", REJECTED_DELIVERIES_SCHEMA
        )
        self.rejected_lines = make_table("rejected_lines", REJECTED_LINES_SCHEMA)

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open an existing warehouse, raising on a wrong path instead of reading empty tables."""
        if not Folder(spark, root).holds("dim_match"):
            raise FileNotFoundError(f"No warehouse at {root}")
        return cls(spark, root)

    def star(self) -> dict[str, StoredTable]:
        """Return the seven star schema tables, keyed by name."""
        return {
            "dim_date": self.dim_date,
            "dim_venue": self.dim_venue,
            "dim_team": self.dim_team,
            "dim_player": self.dim_player,
            "dim_match": self.dim_match,
            "fact_deliveries": self.fact_deliveries,
            "fact_match_innings": self.fact_match_innings,
        }

    def tables(self) -> dict[str, StoredTable]:
        """Return all tables, keyed by name."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, StoredTable)
        }

    def read(self, name: str) -> DataFrame:
        """Read a table, resolving foreign keys for late-arriving dimension members.

        Only the few rows with a name but no key are looked up again.
        """
        df = self.tables()[name].read()
        if name not in NULLABLE_KEY_ROLES:
            return df
        team_roles, player_roles = NULLABLE_KEY_ROLES[name]
        missing_key_conditions = (
            f"{role} IS NOT NULL AND {role}_key IS NULL"
            for role in team_roles + player_roles
        )
        has_missing_key = expr(" OR ".join(missing_key_conditions))
        with_team_keys = self.dim_team.completed(
            df.filter(has_missing_key), *team_roles
        )
        return df.filter(~has_missing_key).unionByName(
            self.dim_player.completed(with_team_keys, *player_roles)
        )

    def publish_tables(self) -> None:
        """Register the current snapshot of each table as a temporary view for ad-hoc SQL."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(name)

    def create(self) -> None:
        """Create any star schema tables that do not exist yet."""
        for table in self.star().values():
            table.create()

    def matches(self) -> DataFrame:
        return nullify_unresolved_names(
            self.dim_team.completed(self.dim_match.read(), "winner"), "winner"
        )

    def match_details(self) -> DataFrame:
        matches = nullify_unresolved_names(
            self.read("dim_match"), "winner", "toss_winner", "player_of_match"
        )
        return null_safe_join(matches, self.venues(), ["venue_name"])

    def venues(self) -> DataFrame:
        return deduplicate_venues(self.dim_venue.read())

    def players(self) -> DataFrame:
        return self.dim_player.read().select("player_name", "is_current")

    def innings(self) -> DataFrame:
        return self.fact_match_innings.read()

    def match_totals(
        self, *keys: str, where: str = "true", **measures: str
    ) -> DataFrame:
        deliveries = self.fact_deliveries.read().filter(where)
        return deliveries.groupBy(*MATCH_ATTRIBUTES, *keys).agg(
            *aliased_columns(**measures)
        )


def nullify_unresolved_names(df: DataFrame, *name_columns: str) -> DataFrame:
    """Set each name column to null where its foreign key is null, i.e. the lookup failed."""
    masked_columns = aliased_columns(
        **{
            column: f"CASE WHEN {column}_key IS NOT NULL THEN {column} END"
            for column in name_columns
        }
    )
    return df.withColumns(dict(zip(name_columns, masked_columns)))
