"""Entity resolution for players, whom the feeds identify only by name.

1. Merge spelling variants with ``spellings.resolve_canonical_names``.
2. Split placeholder names. A name is a placeholder if it has no main team and either appears for
   many teams in a season or is often both batter and non-striker. Each of its appearances is
   treated as a separate person.
3. Split namesakes. One person cannot be a regular for two teams in a season, and a second date of
   birth in the registry indicates a second person. Any other team change is a transfer or rename.
"""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creaseline.functions.columns import aliased_columns, sum_columns
from creaseline.operators.joins import anti_join, semi_join, null_safe_join
from creaseline.plans.quality.spellings import resolve_canonical_names
from creaseline.plans.registries import filter_valid_updates
from creaseline.plans.staging import first_match_rows, stage_deliveries
from creaseline.session import materialize_parquet

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TEAMS_PER_SEASON = 5
# A single player is expected to play more than this share of matches for each season's main team.
MAIN_TEAM_SHARE = 0.6
# The same name as batter and non-striker is tolerated as a data entry error in one match plus
# this share of the name's matches.
SLIP_SHARE = 0.05
REGULAR_MATCHES = 2
# Players may be registered up to this many days after their first match.
REGISTRATION_GRACE_DAYS = 60

PERSON_ID_SQL = """
    CASE WHEN name_kind = 'stand_in' THEN xxhash64(person_name, match_id, team_name, 'stand_in')
    ELSE xxhash64(person_name, coalesce(person_no, 0L)) END
"""


def resolve_identities(
    raw_matches: DataFrame, raw_deliveries: DataFrame, player_updates: DataFrame
) -> DataFrame:
    """Return one row per match, team and raw player name, with the most likely ``person_id``.

    ``person_name`` is the canonical spelling. ``name_kind`` indicates whether the name belongs to
    one person (``sole``), is shared by several (``namesakes``) or is a placeholder (``stand_in``).
    """
    matches = first_match_rows(raw_matches).select("match_id", "match_date", "season")
    appearances = materialize_parquet(
        null_safe_join(_get_appearances(raw_deliveries), matches, ["match_id"])
    )
    birth_dates = filter_valid_updates(player_updates, "player_name").where(
        "dob IS NOT NULL"
    )

    canonical_names = materialize_parquet(
        resolve_canonical_names(appearances, birth_dates)
    )
    appearances = null_safe_join(appearances, canonical_names, ["player_name"])
    birth_dates = null_safe_join(birth_dates, canonical_names, ["player_name"], "inner")

    team_seasons = materialize_parquet(_aggregate_team_seasons(appearances))
    placeholders = _find_placeholder_names(team_seasons)
    spells = materialize_parquet(
        _assign_person_numbers(
            anti_join(team_seasons, placeholders, ["person_name"]), birth_dates
        )
    )
    name_kinds = placeholders.selectExpr(
        "person_name", "'stand_in' AS name_kind"
    ).union(
        spells.where("person_no > 0")
        .selectExpr("person_name", "'namesakes'")
        .distinct()
    )

    resolved_appearances = null_safe_join(
        appearances, spells, ["person_name", "team_name"]
    )
    return null_safe_join(resolved_appearances, name_kinds, ["person_name"]).selectExpr(
        "match_id",
        "match_date",
        "team_name",
        "player_name",
        f"{PERSON_ID_SQL} AS person_id",
        "person_name",
        "coalesce(name_kind, 'sole') AS name_kind",
    )


def _get_appearances(raw_deliveries: DataFrame) -> DataFrame:
    """Return each name's matches and teams, filling null teams from the player's other balls."""
    participants = stage_deliveries(
        raw_deliveries.where("match_id IS NOT NULL")
    ).selectExpr(
        "match_id",
        "inning",
        """stack(3,
            batter, true, batting_team, batter = non_striker,
            non_striker, true, batting_team, false,
            bowler, false, bowling_team, false
        ) AS (player_name, is_batting, team_name, with_self)""",
    )
    with_self_agg = aliased_columns(with_self="bool_or(with_self)")
    group_keys = ["match_id", "inning", "is_batting", "player_name"]
    return (
        participants.where("player_name IS NOT NULL")
        .groupBy(*group_keys, "team_name")
        .agg(*with_self_agg)
        .groupBy(*group_keys)
        .agg(*aliased_columns(team_name="min(team_name)"), *with_self_agg)
        .groupBy("match_id", "team_name", "player_name")
        .agg(*with_self_agg)
    )


def _aggregate_team_seasons(appearances: DataFrame) -> DataFrame:
    return appearances.groupBy("person_name", "team_name", "season").agg(
        *aliased_columns(
            matches="count(*)",
            matches_with_self="count_if(with_self)",
            first_day="min(unix_date(match_date))",
            last_day="max(unix_date(match_date))",
        )
    )


def _find_placeholder_names(team_seasons: DataFrame) -> DataFrame:
    count_cols = ("matches", "matches_with_self")
    has_many_teams = f"teams > {MAX_TEAMS_PER_SEASON}"
    is_often_own_partner = f"matches_with_self > 1 + {SLIP_SHARE} * matches"
    return (
        team_seasons.where("team_name IS NOT NULL")
        .groupBy("person_name", "season")
        .agg(
            *aliased_columns(teams="count(*)", for_main_team="max(matches)"),
            *sum_columns(*count_cols),
        )
        .groupBy("person_name")
        .agg(
            *aliased_columns(teams="max(teams)"),
            *sum_columns("for_main_team", *count_cols),
        )
        .where(f"for_main_team <= {MAIN_TEAM_SHARE} * matches")
        .where(f"{has_many_teams} OR {is_often_own_partner}")
        .select("person_name")
    )


def _assign_person_numbers(
    team_seasons: DataFrame, birth_dates: DataFrame
) -> DataFrame:
    """Assign a ``person_no`` to each team spell of names that may refer to several people.

    Placeholder names are already filtered out, so each name has only a few spells per season.
    """
    team_seasons = team_seasons.where("team_name IS NOT NULL AND first_day IS NOT NULL")
    registrations = (
        birth_dates.groupBy("person_name", "dob")
        .agg(*aliased_columns(day="min(unix_date(valid_from))"))
        .groupBy("person_name")
        .agg(*aliased_columns(registered_on="collect_set(day)"))
    )
    is_regular = f"matches >= {REGULAR_MATCHES} AND season IS NOT NULL"
    season_conflicts = (
        team_seasons.where(is_regular)
        .groupBy("person_name", "season")
        .count()
        .where("count > 1")
    )
    ambiguous_names = season_conflicts.select("person_name").union(
        registrations.where("size(registered_on) > 1").select("person_name")
    )
    spells = (
        semi_join(team_seasons, ambiguous_names, ["person_name"])
        .groupBy("person_name", "team_name")
        .agg(
            *aliased_columns(
                first_day="min(first_day)",
                last_day="max(last_day)",
                regular_in=f"collect_set(season) FILTER (WHERE {is_regular})",
            )
        )
        .join(registrations, "person_name", "left")
        .withColumn("registered_on", expr("coalesce(registered_on, array())"))
    )
    schema = "person_name STRING, team_name STRING, person_no BIGINT"
    return spells.groupBy("person_name").applyInPandas(_assign_spells_to_people, schema)


def _assign_spells_to_people(spells: pd.DataFrame) -> pd.DataFrame:
    """Assign one name's spells, in date order, to a person with no season conflict or a new one."""
    spells = spells.sort_values(["first_day", "team_name"])
    seasons_by_person: list[set[int]] = []
    last_seen: list[int] = []
    person_numbers = []
    for spell in spells.itertuples():
        seasons = set(spell.regular_in)
        num_registered = (
            spell.registered_on <= spell.first_day + REGISTRATION_GRACE_DAYS
        ).sum()
        is_new_person = bool(seasons) and num_registered > len(seasons_by_person)
        candidates = [
            person
            for person, assigned_seasons in enumerate(seasons_by_person)
            if not assigned_seasons & seasons
        ]
        if candidates and not is_new_person:
            person = min(
                candidates,
                key=lambda candidate: abs(spell.first_day - last_seen[candidate]),
            )
        else:
            person = len(seasons_by_person)
            seasons_by_person.append(set())
            last_seen.append(spell.last_day)
        seasons_by_person[person] |= seasons
        last_seen[person] = max(last_seen[person], spell.last_day)
        person_numbers.append(person)
    return spells[["person_name", "team_name"]].assign(person_no=person_numbers)
