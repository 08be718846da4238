"""Similarity search and clustering on batter scoring profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from creaseline.functions.columns import (
    aliased_columns,
    normalize_numeric_types,
    sum_columns,
)
from creaseline.operators.neighbours import nearest_neighbours
from creaseline.plans.models.training import assemble_features
from creaseline.plans.scorebook import Scorebook

# A profile is the share of a batter's balls with each of these outcomes.
OUTCOME_CONDITIONS = {
    "dot_share": "batsman_runs = 0",
    "single_share": "batsman_runs = 1",
    "four_share": "batsman_runs = 4",
    "six_share": "batsman_runs = 6",
    "wicket_share": "is_wicket",
}


def batter_profiles(scorebook: Scorebook, min_balls: int = 60) -> DataFrame:
    """Build a scoring profile for each batter who has faced at least ``min_balls`` balls."""
    count_exprs = {
        name: f"count_if({condition})" for name, condition in OUTCOME_CONDITIONS.items()
    }
    return (
        scorebook.match_totals("batter", balls="count(*)", **count_exprs)
        .groupBy(*aliased_columns(player_name="batter"))
        .agg(
            *sum_columns("balls"),
            *aliased_columns(
                **{name: f"sum({name}) / sum(balls)" for name in OUTCOME_CONDITIONS}
            ),
        )
        .filter(f"balls >= {min_balls:d}")
    )


def similar_batters(profiles: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each batter's nearest neighbours by profile, using an exact search."""
    neighbours = nearest_neighbours(
        profiles, "player_name", list(OUTCOME_CONDITIONS), num_neighbours
    )
    return normalize_numeric_types(neighbours).selectExpr(
        "player_name",
        "rank AS neighbour_rank",
        "neighbour AS neighbour_name",
        "distance",
    )


def cluster_batting_styles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a ``cluster`` column by running k-means on the batter profiles."""
    features_df = assemble_features(
        profiles, {name: name for name in OUTCOME_CONDITIONS}
    )
    # Spark's k-means fails with fewer than two distinct points.
    has_variance = " OR ".join(
        f"min({name}) < max({name})" for name in OUTCOME_CONDITIONS
    )
    if not features_df.selectExpr(has_variance).first()[0]:
        clustered = features_df.withColumn("cluster", lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=5e-4, predictionCol="cluster"
        )
        clustered = kmeans.fit(features_df).transform(features_df)
    return normalize_numeric_types(clustered.drop("features"))
