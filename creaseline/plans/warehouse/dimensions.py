"""Load the dimension tables. Loads are insert-only and never update existing rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from creaseline.functions.columns import aliased_columns
from creaseline.functions.dates import date_attributes
from creaseline.functions.keys import surrogate_key
from creaseline.operators.joins import (
    anti_join,
    flag_known,
    null_safe_join,
    prefilter_by_batch,
)
from creaseline.operators.reshape import distinct_values
from creaseline.plans import staging
from creaseline.plans.warehouse.star import Warehouse
from creaseline.session import run_concurrently
from creaseline.sources.tables import StoredTable

# Default venue and match attributes, used until a feed provides a value.
DEFAULT_COUNTRY = "India"
DEFAULT_MATCH_TYPE = "League"

# Columns that uniquely identify a raw match row.
MATCH_ROW_KEY = ("match_id", "row_no")


def insert_new_rows(
    table: StoredTable, rows: DataFrame, natural_key: Sequence[str]
) -> None:
    """Append the rows whose natural key is not already in the table."""
    if table.commits():
        existing = (
            table.read()
            if table.is_small()
            else prefilter_by_batch(table.read(), rows, natural_key[0])
        )
        rows = anti_join(rows, existing, natural_key)
    table.append(rows)


def build_current_dimension_rows(
    names: DataFrame, entity_type: str, as_of: date
) -> DataFrame:
    """Build current team or player dimension rows, valid from ``as_of``."""
    return names.select(
        f"{entity_type}_name",
        *aliased_columns(
            valid_from=lit(as_of), valid_to="CAST(NULL AS DATE)", is_current="true"
        ),
    )


def build_venue_dimension_rows(venue_city_pairs: DataFrame) -> DataFrame:
    """Build venue dimension rows from venue-city pairs, using the default country."""
    return venue_city_pairs.select(
        "venue_name", "city", lit(DEFAULT_COUNTRY).alias("country")
    )


def load_dates(warehouse: Warehouse, raw_matches: DataFrame) -> None:
    """Insert new match dates into the date dimension."""
    match_dates = raw_matches.selectExpr("match_date AS full_date").dropna().distinct()
    date_key = surrogate_key("full_date").alias("date_key")
    dimension_rows = match_dates.select(
        date_key, "full_date", *date_attributes("full_date")
    )
    insert_new_rows(warehouse.dim_date, dimension_rows, ["full_date"])


def load_venues(warehouse: Warehouse, raw_matches: DataFrame) -> None:
    """Insert new venue-city pairs into the venue dimension."""
    dimension_rows = build_venue_dimension_rows(
        staging.extract_venue_city_pairs(raw_matches)
    )
    warehouse.dim_venue.append(warehouse.dim_venue.unseen(dimension_rows))


def load_teams(warehouse: Warehouse, raw_matches: DataFrame, as_of: date) -> None:
    """Insert new teams into the team dimension, valid from ``as_of``."""
    dimension_rows = build_current_dimension_rows(
        staging.extract_team_names(raw_matches), "team", as_of
    )
    warehouse.dim_team.append(warehouse.dim_team.unseen(dimension_rows))


def load_players(warehouse: Warehouse, raw_deliveries: DataFrame, as_of: date) -> None:
    """Insert new players into the player dimension, valid from ``as_of``."""
    dimension_rows = build_current_dimension_rows(
        staging.extract_player_names(raw_deliveries), "player", as_of
    )
    warehouse.dim_player.append(warehouse.dim_player.unseen(dimension_rows))


def load_matches(warehouse: Warehouse, raw_matches: DataFrame) -> None:
    """Insert the earliest row for each new match ID. The other dimensions must be loaded first."""
    dimension_rows = build_match_dimension_rows(
        warehouse, staging.first_match_rows(raw_matches)
    )
    insert_new_rows(warehouse.dim_match, dimension_rows, ["match_id"])


def build_match_dimension_rows(
    warehouse: Warehouse, staged_matches: DataFrame
) -> DataFrame:
    """Build match dimension rows from staged matches. Expects one row per match ID."""
    dim_team = warehouse.dim_team
    dim_player = warehouse.dim_player
    teams = dim_team.near(
        distinct_values(staged_matches, ["toss_winner", "winner"], "team_name")
    )
    players = dim_player.near(
        staged_matches.selectExpr("player_of_match AS player_name")
    )
    venues = warehouse.venues()
    if not warehouse.dim_venue.is_small():
        venues = prefilter_by_batch(venues, staged_matches, "venue_name")
    matches = null_safe_join(staged_matches.drop("city"), venues, ["venue_name"])
    matches = flag_known(matches, teams.select("team_name"), "toss_winner", "winner")
    matches = flag_known(matches, players.select("player_name"), "player_of_match")
    return matches.select(
        "*",
        *aliased_columns(
            match_key=surrogate_key("match_id"),
            date_key=surrogate_key("match_date"),
            venue_key=warehouse.dim_venue.key_of("venue_name", "city"),
            team1_key=dim_team.key_of("team1"),
            team2_key=dim_team.key_of("team2"),
            toss_winner_key=dim_team.key_of("toss_winner", known="toss_winner_known"),
            winner_key=dim_team.key_of("winner", known="winner_known"),
            player_of_match_key=dim_player.key_of(
                "player_of_match", known="player_of_match_known"
            ),
            match_type=lit(DEFAULT_MATCH_TYPE),
            dl_applied="false",
        ),
    )


def find_rejected_matches(raw_matches: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the full raw match rows absent from ``matches``, each with a reject ``reason``."""
    reason_sql = (
        "CASE WHEN match_id IS NULL THEN 'no_match_id' ELSE 'repeated_match_id' END"
    )
    return anti_join(raw_matches, matches, MATCH_ROW_KEY).withColumn(
        "reason", expr(reason_sql)
    )


def quarantine_rejected_matches(warehouse: Warehouse, raw_matches: DataFrame) -> None:
    """Write the match rows that ``load_matches`` skipped to the reject table."""
    rejected = find_rejected_matches(raw_matches, warehouse.dim_match.read())
    insert_new_rows(warehouse.rejected_matches, rejected, MATCH_ROW_KEY)


def load_dimensions(
    warehouse: Warehouse,
    raw_matches: DataFrame,
    raw_deliveries: DataFrame | None,
    as_of: date,
) -> None:
    """Load the independent dimensions, then the match dimension that references them.

    If ``raw_deliveries`` is None, loading players is deferred to the delivery stream.
    """
    load_independent_dimensions(warehouse, raw_matches, raw_deliveries, as_of)
    load_matches(warehouse, raw_matches)


def load_independent_dimensions(
    warehouse: Warehouse,
    raw_matches: DataFrame,
    raw_deliveries: DataFrame | None,
    as_of: date,
) -> None:
    """Concurrently load dates, venues, teams and, if ``raw_deliveries`` is provided, players."""
    load_tasks = [
        lambda: load_dates(warehouse, raw_matches),
        lambda: load_venues(warehouse, raw_matches),
        lambda: load_teams(warehouse, raw_matches, as_of),
    ]
    if raw_deliveries is not None:
        load_tasks.append(lambda: load_players(warehouse, raw_deliveries, as_of))
    run_concurrently(warehouse.spark, *load_tasks)
