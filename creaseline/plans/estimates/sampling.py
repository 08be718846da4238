"""Stratified sampling of whole matches to build a small, representative extract of the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from creaseline.functions.columns import aliased_columns
from creaseline.operators.joins import semi_join, null_safe_join
from creaseline.operators.running import with_running_totals
from creaseline.session import materialize_parquet
from creaseline.sources import feeds
from creaseline.sources.tables import StoredTable


def sample_matches(
    matches: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly 1 / ``downsample_factor`` of each season's matches, rounded up.

    Each sampled match has a sampling ``weight``. Selection uses a seeded hash of the match ID, so
    it is independent of row order and partitioning.
    """
    hashed_matches = matches.select(
        "match_id", "season", xxhash64("match_id", lit(seed)).alias("lot")
    )
    ranked_matches = with_running_totals(
        hashed_matches, ["season"], ["lot", "match_id"], place="1"
    )
    quotas = matches.groupBy("season").agg(
        *aliased_columns(
            matches="count(*)",
            quota=f"(count(*) + {downsample_factor - 1:d}) DIV {downsample_factor:d}",
        )
    )
    sampled_matches = null_safe_join(ranked_matches, quotas, ["season"]).filter(
        "place <= quota"
    )
    return sampled_matches.selectExpr("match_id", "season", "matches / quota AS weight")


def write_sample_deliveries(
    sampled_matches: DataFrame, raw_deliveries: DataFrame, path: str
) -> DataFrame:
    """Write the sampled matches' raw deliveries and return the sample with ball and run totals."""
    sampled_matches = materialize_parquet(sampled_matches)
    extract_table = StoredTable(
        sampled_matches.sparkSession, path, feeds.DELIVERIES_SCHEMA
    )
    extract_table.replace(semi_join(raw_deliveries, sampled_matches, ["match_id"]))
    by_match = extract_table.read().groupBy("match_id")
    totals = by_match.agg(
        *aliased_columns(balls="count(*)", total_runs="sum(total_runs)")
    )
    return sampled_matches.join(totals, "match_id", "left").fillna(
        0, ["balls", "total_runs"]
    )
