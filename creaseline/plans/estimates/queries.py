"""Entry points that run the approximate aggregates and sampling on a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.estimates import sampling, sketches
from creaseline.plans.scorebook import read_scorebook
from creaseline.plans.staging import first_match_rows, latest_balls
from creaseline.session import create_scratch_folder
from creaseline.sources.feeds import Feeds


def approx_distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-season sketches and use them to estimate distinct batters, bowlers and matchups."""
    season_sketches = sketches.SeasonSketches(
        spark, create_scratch_folder(spark, "sketches")
    )
    season_sketches.add(read_scorebook(spark, data_dir))
    return season_sketches.estimates()


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 first-innings totals at each venue."""
    feeds = Feeds(spark, data_dir)
    return sketches.score_quantiles(
        first_match_rows(feeds.matches), latest_balls(feeds.deliveries)
    )


def approx_busiest_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent batter names in the feed, to detect placeholders and data skew."""
    return sketches.find_frequent_batters(Feeds(spark, data_dir).deliveries)


def stratified_match_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of each season's matches, write their deliveries and return the weighted sample."""
    feeds = Feeds(spark, data_dir)
    sampled_matches = sampling.sample_matches(first_match_rows(feeds.matches))
    return sampling.write_sample_deliveries(
        sampled_matches, feeds.deliveries, create_scratch_folder(spark, "extract")
    )
