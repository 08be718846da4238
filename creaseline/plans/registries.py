"""Profiles and histories built from the player, team and venue registry change feeds.

Updates arrive out of order and can conflict. A profile is effective from its ``valid_from``, and
only the latest update for each date is kept. After this deduplication a name has at most one row
per calendar day, which bounds the size of every window partition below.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lag, lead, struct

from creaseline.functions.columns import aliased_columns
from creaseline.operators.joins import null_safe_join
from creaseline.operators.ranking import first_n_per_key
from creaseline.plans.staging import blanks_to_null

PLAYER_ATTRIBUTES = ("country", "batting_style", "bowling_style", "player_role", "dob")
TEAM_ATTRIBUTES = ("short_name", "home_city", "home_ground", "founded_year")
VENUE_ATTRIBUTES = ("country", "capacity", "pitch_type")


def filter_valid_updates(updates: DataFrame, key_col: str) -> DataFrame:
    """Keep updates with a non-empty key and a ``valid_from``, converting blanks to null."""
    return blanks_to_null(updates.filter(f"{key_col} != '' AND valid_from IS NOT NULL"))


def daily_profiles(updates: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate updates, keeping the latest per key and ``valid_from``."""
    return first_n_per_key(
        filter_valid_updates(updates, key_col),
        [key_col, "valid_from"],
        [desc("update_no")],
    )


def latest_profiles(updates: DataFrame, key_col: str) -> DataFrame:
    """Return the latest profile for each key."""
    latest_first = [desc("valid_from"), desc("update_no")]
    return first_n_per_key(
        filter_valid_updates(updates, key_col), [key_col], latest_first
    )


def latest_player_profiles(player_updates: DataFrame) -> DataFrame:
    """Return the latest profile for each player."""
    return latest_profiles(player_updates, "player_name")


def build_player_history(player_updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 player history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    No-op updates create no version. A retirement closes the previous version without opening one.
    """
    player_window = Window.partitionBy("player_name").orderBy("valid_from")
    tracked_attributes = struct(*PLAYER_ATTRIBUTES, "retired")
    return (
        daily_profiles(player_updates, "player_name")
        .fillna({"retired": False})
        .withColumn(
            "unchanged",
            tracked_attributes.eqNullSafe(lag(tracked_attributes).over(player_window)),
        )
        .filter("NOT unchanged")
        .withColumn("valid_to", lead("valid_from").over(player_window))
        .filter("NOT retired")
        .selectExpr(
            "player_name",
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
            *PLAYER_ATTRIBUTES,
        )
    )


def former_team_names(team_updates: DataFrame) -> DataFrame:
    """Return each ``team_name`` that was replaced and not reused, with its ``valid_to`` date."""
    renames = filter_valid_updates(team_updates, "team_name").filter(
        "former_name IS NOT NULL"
    )
    last_used = latest_profiles(team_updates, "team_name").selectExpr(
        "team_name AS former_name", "struct(valid_from, update_no) AS last_used"
    )
    return (
        null_safe_join(renames, last_used, ["former_name"])
        .filter("last_used IS NULL OR struct(valid_from, update_no) > last_used")
        .groupBy("former_name")
        .agg(*aliased_columns(valid_to="min(valid_from)"))
        .withColumnRenamed("former_name", "team_name")
    )


def venue_profiles(venue_updates: DataFrame) -> DataFrame:
    """Return each venue's latest non-null value for every attribute, and its survey count."""
    latest_value_exprs = {
        column: f"max_by({column}, update_no) FILTER (WHERE {column} IS NOT NULL)"
        for column in VENUE_ATTRIBUTES
    }
    surveys = blanks_to_null(venue_updates.filter("venue_name != ''")).distinct()
    return surveys.groupBy("venue_name", "city").agg(
        *aliased_columns(**latest_value_exprs, surveys="count(*)")
    )
