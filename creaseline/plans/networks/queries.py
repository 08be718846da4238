"""Entry points that run the grouping and rating jobs on a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.networks import groups, ratings
from creaseline.plans.scorebook import read_scorebook
from creaseline.plans.staging import contested_matches, first_match_rows, latest_balls
from creaseline.sources.feeds import Feeds


def franchise_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every name each franchise has used, with its current name and total wins."""
    feeds = Feeds(spark, data_dir)
    return groups.franchise_lineage(first_match_rows(feeds.matches), feeds.team_updates)


def partner_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partnership graph's components, within which player records are comparable."""
    return groups.partner_network_components(Feeds(spark, data_dir).deliveries)


def dismissal_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players by PageRank on the dismissal graph."""
    return ratings.dismissal_pagerank(latest_balls(Feeds(spark, data_dir).deliveries))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams from their head-to-head results."""
    return ratings.team_strength_ratings(
        contested_matches(Feeds(spark, data_dir).matches)
    )


def adjusted_player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strike rates and economy rates adjusted for opponent strength."""
    return ratings.adjusted_player_ratings(read_scorebook(spark, data_dir))
