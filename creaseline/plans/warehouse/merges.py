"""Merge the registry feeds into the dimension tables. Existing surrogate keys never change."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from creaseline.operators.joins import null_safe_join
from creaseline.plans import registries
from creaseline.plans.warehouse.dimensions import (
    build_current_dimension_rows,
    build_venue_dimension_rows,
)
from creaseline.plans.warehouse.star import Warehouse
from creaseline.plans.warehouse.storage import HashKeyedDimension
from creaseline.session import materialize_checkpoint


def merge_team_profiles(
    warehouse: Warehouse, team_updates: DataFrame, as_of: date
) -> DataFrame:
    """Upsert each team's latest profile and expire the rows for former team names.

    Expects the full registry feed. Returns the merged dimension with each row's ``action``.
    """
    profiles = registries.latest_profiles(team_updates, "team_name")
    teams = _paired(
        warehouse.dim_team,
        build_current_dimension_rows(profiles, "team", as_of),
        profiles,
        ["team_name"],
    )
    former_names = registries.former_team_names(team_updates).withColumnRenamed(
        "valid_to", "given_up"
    )
    valid_to = "coalesce(given_up, CASE WHEN profile IS NULL THEN valid_to END)"
    merged = null_safe_join(teams, former_names, ["team_name"]).withColumns(
        _build_overwrite_columns(registries.TEAM_ATTRIBUTES)
        | {"valid_to": expr(valid_to), "is_current": expr(f"{valid_to} IS NULL")}
    )
    merged = materialize_checkpoint(merged.drop("profile", "given_up"))
    warehouse.dim_team.replace(merged)
    return merged


def merge_venue_profiles(warehouse: Warehouse, venue_updates: DataFrame) -> DataFrame:
    """Upsert the latest value of each venue attribute. Nulls never overwrite existing values.

    Returns the merged dimension with each row's ``action`` and ``surveys`` count.
    """
    profiles = registries.venue_profiles(venue_updates)
    venues = _paired(
        warehouse.dim_venue,
        build_venue_dimension_rows(profiles),
        profiles,
        ["venue_name", "city"],
    )
    merged = venues.withColumns(
        {
            name: coalesce(f"profile.{name}", name)
            for name in registries.VENUE_ATTRIBUTES
        }
        | {"surveys": expr("coalesce(profile.surveys, 0)")}
    )
    merged = materialize_checkpoint(merged.drop("profile"))
    warehouse.dim_venue.replace(merged)
    return merged


def merge_player_profiles(
    warehouse: Warehouse, player_updates: DataFrame, as_of: date
) -> DataFrame:
    """Upsert each player's latest profile and expire retired players, excluding them from reports.

    Expects the full registry feed. Returns the merged dimension with each row's ``action``.
    """
    profiles = registries.latest_player_profiles(player_updates)
    players = _paired(
        warehouse.dim_player,
        build_current_dimension_rows(profiles, "player", as_of),
        profiles,
        ["player_name"],
    )
    valid_to = (
        "if(profile IS NULL, valid_to, if(profile.retired, profile.valid_from, NULL))"
    )
    merged = players.withColumns(
        _build_overwrite_columns(registries.PLAYER_ATTRIBUTES)
        | {"valid_to": expr(valid_to), "is_current": expr(f"{valid_to} IS NULL")}
    )
    merged = materialize_checkpoint(merged.drop("profile"))
    warehouse.dim_player.replace(merged)
    return merged


def store_player_history(warehouse: Warehouse, player_updates: DataFrame) -> None:
    """Rebuild the versioned player dimension from the full registry feed."""
    versions = registries.build_player_history(player_updates)
    warehouse.dim_player_history.replace(
        versions.withColumn("player_key", warehouse.dim_player.key_of("player_name"))
    )


def _paired(
    table: HashKeyedDimension,
    candidates: DataFrame,
    profiles: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Left join existing and new dimension rows to their ``profile`` and set the merge ``action``."""
    new_rows = table.unseen(candidates).withColumn("action", lit("inserted"))
    dimension_rows = table.read().unionByName(new_rows, allowMissingColumns=True)
    action = "coalesce(action, CASE WHEN profile IS NULL THEN 'unchanged' ELSE 'updated' END)"
    with_profile = null_safe_join(
        dimension_rows,
        profiles.selectExpr(*join_keys, "struct(*) AS profile"),
        join_keys,
    )
    return with_profile.withColumn("action", expr(action))


def _build_overwrite_columns(attributes: Sequence[str]) -> dict:
    return {
        name: expr(f"CASE WHEN profile IS NULL THEN {name} ELSE profile.{name} END")
        for name in attributes
    }
