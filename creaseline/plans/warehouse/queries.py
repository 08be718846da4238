"""Queries that run the load jobs from a feed directory into a scratch warehouse and read it back."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lit, row_number

from creaseline.functions.columns import (
    aliased_columns,
    normalize_numeric_types,
    sum_columns,
)
from creaseline.functions.dates import period_number, period_conditions
from creaseline.operators.joins import null_safe_join
from creaseline.plans import staging
from creaseline.plans.innings import INNINGS_KEY
from creaseline.plans.registries import (
    PLAYER_ATTRIBUTES,
    TEAM_ATTRIBUTES,
    VENUE_ATTRIBUTES,
)
from creaseline.plans.warehouse import dimensions, facts, merges, weekdays
from creaseline.plans.warehouse.amendments import restate_matches
from creaseline.plans.warehouse.corrections import CorrectedBalls
from creaseline.plans.warehouse.star import Warehouse, nullify_unresolved_names
from creaseline.plans.warehouse.storage import TARGET_FILE_BYTES
from creaseline.session import run_concurrently, create_scratch_folder
from creaseline.sources.feeds import Feeds, conform_to_deliveries_schema
from creaseline.sources.inbox import unpack_csv_files

# Effective date for new teams and players, fixed to keep results reproducible.
AS_OF = date(2025, 7, 1)

# Load dates on which the second and third batches start.
BATCH_CUTOFF_DATES = (date(2023, 7, 1), date(2024, 7, 1))

FIRST_LOAD_SQL = (
    "CASE WHEN key_after_first_load IS NULL THEN 2L ELSE 1L END AS first_load"
)


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def stage_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged match rows, with the season parsed and defaults applied."""
    return staging.stage_matches(Feeds(spark, data_dir).matches)


def stage_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged deliveries with their phase and extras, boundary and wicket flags."""
    return staging.stage_deliveries(Feeds(spark, data_dir).deliveries)


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension with match dates and their calendar attributes."""
    warehouse = _create_scratch_warehouse(spark)
    dimensions.load_dates(warehouse, Feeds(spark, data_dir).matches)
    return warehouse.dim_date.read()


def load_dim_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the venue dimension with the distinct (venue, city) pairs in the match feed."""
    warehouse = _create_scratch_warehouse(spark)
    dimensions.load_venues(warehouse, Feeds(spark, data_dir).matches)
    return warehouse.dim_venue.read()


def load_dim_team(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Load the team dimension with every team listed as either side of a match."""
    warehouse = _create_scratch_warehouse(spark)
    dimensions.load_teams(warehouse, Feeds(spark, data_dir).matches, as_of)
    teams = warehouse.dim_team.read()
    return teams.select("team_key", "team_name", "valid_from", "valid_to", "is_current")


def load_dim_player(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the player dimension with every batter, bowler and non-striker."""
    warehouse = _create_scratch_warehouse(spark)
    dimensions.load_players(warehouse, Feeds(spark, data_dir).deliveries, as_of)
    players = warehouse.dim_player.read()
    return players.select(
        "player_key", "player_name", "valid_from", "valid_to", "is_current"
    )


def load_dim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match dimension and return it with its seven foreign keys resolved to attributes."""
    warehouse = _create_scratch_warehouse(spark)
    feeds = Feeds(spark, data_dir)
    dimensions.load_dimensions(warehouse, feeds.matches, feeds.deliveries, AS_OF)
    teams = warehouse.dim_team.read()
    lookups = [
        warehouse.dim_date.read().select("date_key", "full_date"),
        warehouse.dim_venue.read().select("venue_key", "venue_name", "city"),
        teams.selectExpr("team_key AS team1_key", "team_name AS team_1"),
        teams.selectExpr("team_key AS team2_key", "team_name AS team_2"),
        teams.selectExpr("team_key AS toss_winner_key", "team_name AS toss_winner"),
        teams.selectExpr("team_key AS winner_key", "team_name AS winner"),
        warehouse.dim_player.read().selectExpr(
            "player_key AS player_of_match_key", "player_name AS player_of_match"
        ),
    ]
    matches = warehouse.dim_match.read()
    for lookup in lookups:
        join_key, *attributes = lookup.columns
        matches = null_safe_join(matches.drop(*attributes), lookup, [join_key])
    return matches.select(
        "match_key",
        "match_id",
        "full_date",
        "season",
        "match_type",
        "venue_name",
        "city",
        "team_1",
        "team_2",
        "toss_winner",
        "toss_decision",
        "winner",
        "win_by_runs",
        "win_by_wickets",
        "player_of_match",
        "dl_applied",
    )


def _build_warehouse_with_facts(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_scratch_warehouse(spark)
    feeds = Feeds(spark, data_dir)
    dimensions.load_dimensions(warehouse, feeds.matches, feeds.deliveries, AS_OF)
    facts.BallBatch(warehouse, feeds.deliveries, feeds.matches).store_facts()
    return warehouse


def load_fact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the delivery facts, with names set to null where the key lookup failed."""
    deliveries = _build_warehouse_with_facts(spark, data_dir).fact_deliveries.read()
    return nullify_unresolved_names(
        deliveries, *facts.NAME_REFERENCE_COLUMNS
    ).selectExpr(
        "match_id",
        "match_date AS full_date",
        "season",
        "venue_name",
        "inning",
        "over_num",
        "ball_num",
        "batter",
        "bowler",
        "non_striker",
        "batting_team",
        "bowling_team",
        "batsman_runs",
        "extra_runs",
        "total_runs",
        "is_wide",
        "is_no_ball",
        "is_bye",
        "is_leg_bye",
        "is_boundary_four",
        "is_boundary_six",
        "is_wicket",
        "dismissal_kind",
        "player_dismissed",
        "fielder",
        "phase",
    )


def quarantine_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the deliveries that fail validation, each with its rejection reason."""
    warehouse = _create_scratch_warehouse(spark)
    feeds = Feeds(spark, data_dir)
    matches = staging.first_match_rows(feeds.matches).select("match_id", "match_date")
    rejected = facts.validate_entries(feeds.deliveries, matches).filter(
        "reason IS NOT NULL"
    )
    warehouse.rejected_deliveries.replace(rejected)
    quarantined = warehouse.rejected_deliveries.read()
    return quarantined.select(
        "entry_no", *staging.POSITION_COLUMNS, "load_date", "reason"
    )


def quarantine_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the match rows that a load would reject, including amended results."""
    warehouse = _create_scratch_warehouse(spark)
    matches = Feeds(spark, data_dir).matches
    rejected = dimensions.find_rejected_matches(
        matches, staging.first_match_rows(matches)
    )
    warehouse.rejected_matches.replace(rejected)
    quarantined = warehouse.rejected_matches.read()
    return quarantined.select(
        "row_no", "match_id", "match_date", "winner", "load_date", "reason"
    )


def _join_previous_keys(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Add each fact's key from the previous snapshot, pairing duplicates by row number.

    Requires only one shuffle, by match.
    """
    keys = (*facts.ENTRY_KEY, "delivery_key")
    current = nullify_unresolved_names(current, *facts.TEAMS).selectExpr(
        *keys, *INNINGS_KEY, "2 AS state"
    )
    combined = current.unionByName(
        previous.selectExpr(*keys, "1 AS state"), allowMissingColumns=True
    )
    duplicate_window = Window.partitionBy(*facts.ENTRY_KEY, "state").orderBy(
        "delivery_key"
    )
    combined = staging.repartition_by_match(combined).withColumn(
        "copy_no", row_number().over(duplicate_window).cast("bigint")
    )
    pair_window = Window.partitionBy(*facts.ENTRY_KEY, "copy_no")
    previous_key = expr("max(IF(state = 1, delivery_key, NULL))").over(pair_window)
    return combined.withColumn("key_after_first_load", previous_key).filter("state = 2")


def compact_fact_table(
    spark: SparkSession,
    data_dir: str,
    batches: int = 8,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append deliveries in batches, compact the table, and return row and file stats per season."""
    warehouse = _create_scratch_warehouse(spark)
    feeds = Feeds(spark, data_dir)
    dimensions.load_dimensions(warehouse, feeds.matches, feeds.deliveries, AS_OF)
    table = warehouse.fact_deliveries
    matches = warehouse.dim_match.read().select(*facts.MATCH_LOOKUP_COLUMNS)
    # Only rejected rows need the remark and time columns, and this job does not store rejects.
    deliveries = conform_to_deliveries_schema(
        feeds.deliveries.drop(*facts.REJECT_ONLY_COLUMNS)
    )
    valid_deliveries = facts.validate_new_entries(deliveries, matches).filter(
        "reason IS NULL"
    )
    fact_rows = facts.build_fact_rows(warehouse, valid_deliveries)
    for batch in range(batches):
        table.append(
            fact_rows.filter(f"pmod(unix_date(load_date), {batches:d}) = {batch}")
        )
    stats_before = (
        table.files().groupBy("season").agg(*aliased_columns(files_before="count(*)"))
    )
    table.compact(file_bytes)

    file_aggs = aliased_columns(files_after="count(*)", bytes_after="sum(file_size)")
    match_totals = warehouse.match_totals(
        balls="count(*)", total_runs="sum(total_runs)"
    )
    season_totals = match_totals.groupBy("season").agg(
        *aliased_columns(matches="count(*)"), *sum_columns("balls", "total_runs")
    )
    stats_after = table.files().groupBy("season").agg(*file_aggs)
    return null_safe_join(
        null_safe_join(season_totals, stats_before, ["season"]), stats_after, ["season"]
    )


def dim_get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load players, teams and venues from the first batch, then all data, and compare the keys."""
    warehouse = _create_scratch_warehouse(spark)
    feeds = Feeds(spark, data_dir)
    is_first_batch = period_conditions("load_date", BATCH_CUTOFF_DATES)[0]
    first_load = _load_dimension_members(
        warehouse,
        feeds.matches.filter(is_first_batch),
        feeds.deliveries.filter(is_first_batch),
    )
    second_load = _load_dimension_members(warehouse, feeds.matches, feeds.deliveries)
    join_keys = ["dimension", "member_name", "city"]
    joined = null_safe_join(
        second_load,
        first_load.withColumnRenamed("member_key", "key_after_first_load"),
        join_keys,
    )
    return joined.selectExpr(
        *join_keys, FIRST_LOAD_SQL, "member_key", "key_after_first_load"
    )


def _load_dimension_members(
    warehouse: Warehouse, matches: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Load the player, team and venue dimensions and return a snapshot of their members."""
    run_concurrently(
        warehouse.spark,
        lambda: dimensions.load_players(warehouse, deliveries, AS_OF),
        lambda: dimensions.load_teams(warehouse, matches, AS_OF),
        lambda: dimensions.load_venues(warehouse, matches),
    )
    members = (
        warehouse.star()[f"dim_{dimension}"]
        .read()
        .select(
            lit(dimension).alias("dimension"),
            *aliased_columns(
                member_name=f"{dimension}_name",
                city=city_expr,
                member_key=f"{dimension}_key",
            ),
        )
        for dimension, city_expr in (
            ("venue", "city"),
            ("team", "NULL"),
            ("player", "NULL"),
        )
    )
    return reduce(DataFrame.union, members)


def player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every version of each player's profile with its validity period (SCD Type 2)."""
    warehouse = _create_scratch_warehouse(spark)
    merges.store_player_history(warehouse, Feeds(spark, data_dir).player_updates)
    return warehouse.dim_player_history.read().drop("player_key")


def merge_team_profiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the team dimension, then merge in the team registry updates."""
    warehouse = _create_scratch_warehouse(spark)
    feeds = Feeds(spark, data_dir)
    dimensions.load_teams(warehouse, feeds.matches, as_of)
    merged = merges.merge_team_profiles(warehouse, feeds.team_updates, as_of)
    return merged.select(
        "team_name", "action", *TEAM_ATTRIBUTES, "valid_to", "is_current"
    )


def merge_venue_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the venue dimension, then merge in the venue inspection updates."""
    warehouse = _create_scratch_warehouse(spark)
    feeds = Feeds(spark, data_dir)
    dimensions.load_venues(warehouse, feeds.matches)
    merged = merges.merge_venue_profiles(warehouse, feeds.venue_updates)
    return merged.select("venue_name", "city", "action", *VENUE_ATTRIBUTES, "surveys")


def merge_player_profiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the player dimension, then merge in registry updates and expire retired players."""
    warehouse = _create_scratch_warehouse(spark)
    feeds = Feeds(spark, data_dir)
    dimensions.load_players(warehouse, feeds.deliveries, as_of)
    merged = merges.merge_player_profiles(warehouse, feeds.player_updates, as_of)
    return merged.select(
        "player_name", "action", *PLAYER_ATTRIBUTES, "valid_to", "is_current"
    )


def merge_ball_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier batches, merge in the last, and return each delivery's current version."""
    table = CorrectedBalls(spark, create_scratch_folder(spark, "corrections"))
    for batch_filter in period_conditions("load_date", BATCH_CUTOFF_DATES[-1:]):
        table.merge(Feeds(spark, data_dir).deliveries.filter(batch_filter))
    return table.read()
