"""Entry points that train and apply the models on a feed directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.models import forecasts, roles, styles
from creaseline.plans.registries import latest_player_profiles
from creaseline.plans.scorebook import read_scorebook
from creaseline.plans.staging import contested_matches, first_match_rows, latest_balls
from creaseline.sources.feeds import Feeds

# Forecast models train on matches before this date and score those on or after it.
TRAIN_CUTOFF_DATE = date(2024, 1, 1)


def chase_win_probability(
    spark: SparkSession, data_dir: str, cutoff: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Return the chasing team's win probability after each over, with the actual outcome."""
    feeds = Feeds(spark, data_dir)
    matches = first_match_rows(feeds.matches)
    return forecasts.chase_win_probability(
        matches, latest_balls(feeds.deliveries), cutoff
    )


def innings_score_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Return the first-innings total predicted after ten overs, with the actual total."""
    feeds = Feeds(spark, data_dir)
    matches = first_match_rows(feeds.matches)
    return forecasts.innings_score_forecast(
        matches, latest_balls(feeds.deliveries), cutoff
    )


def match_winner_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Return the win probability of ``team1`` at the toss, with the actual outcome."""
    return forecasts.match_winner_model(
        contested_matches(Feeds(spark, data_dir).matches), cutoff
    )


def similar_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar batters to each batter, as potential replacements."""
    return styles.similar_batters(
        styles.batter_profiles(read_scorebook(spark, data_dir))
    )


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's profile, assigned to one of four style clusters."""
    return styles.cluster_batting_styles(
        styles.batter_profiles(read_scorebook(spark, data_dir))
    )


def player_role_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's predicted role, with the registry role where available."""
    feeds = Feeds(spark, data_dir)
    return roles.predict_roles(
        feeds.deliveries, latest_player_profiles(feeds.player_updates)
    )
