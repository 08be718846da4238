"""Entry points that run the data quality checks on a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.quality import arrivals, constraints, identity, scoring, spellings
from creaseline.plans.staging import (
    first_match_rows,
    latest_balls,
    extract_player_names,
    extract_team_names,
    extract_venue_city_pairs,
)
from creaseline.sources.feeds import Feeds


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming rows that violate each warehouse constraint."""
    feeds = Feeds(spark, data_dir)
    return constraints.constraint_violations(feeds.matches, feeds.deliveries)


def unresolved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team and player names that would not resolve to a dimension key on load."""
    feeds = Feeds(spark, data_dir)
    return constraints.unresolved_names(feeds.matches, feeds.deliveries)


def result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each declared result against the ball-by-ball totals."""
    feeds = Feeds(spark, data_dir)
    matches = first_match_rows(feeds.matches)
    return scoring.result_reconciliation(matches, latest_balls(feeds.deliveries))


def irregular_overs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overs with missing, extra or misnumbered balls."""
    return scoring.irregular_overs(latest_balls(Feeds(spark, data_dir).deliveries))


def scoring_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balls with inconsistent runs, extras or wicket fields for the scorer to correct."""
    return scoring.scoring_anomalies(latest_balls(Feeds(spark, data_dir).deliveries))


def team_and_venue_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate pairs of team names and of venue names."""
    matches = Feeds(spark, data_dir).matches
    teams = spellings.find_name_variants(extract_team_names(matches))
    venues = spellings.find_name_variants(
        extract_venue_city_pairs(matches).select("venue_name").distinct()
    )
    return teams.selectExpr("'team' AS kind", "*").union(
        venues.selectExpr("'venue'", "*")
    )


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate pairs of names that probably refer to the same player."""
    return spellings.find_name_variants(
        extract_player_names(Feeds(spark, data_dir).deliveries)
    )


def player_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each appearance a person ID, merging spelling variants and splitting shared names."""
    feeds = Feeds(spark, data_dir)
    return identity.resolve_identities(
        feeds.matches, feeds.deliveries, feeds.player_updates
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion lag of deliveries for each season."""
    feeds = Feeds(spark, data_dir)
    return arrivals.arrival_lag(first_match_rows(feeds.matches), feeds.deliveries)


def overcounted_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose report totals are inflated by duplicates and corrections."""
    return arrivals.overcounted_matches(Feeds(spark, data_dir).deliveries)
