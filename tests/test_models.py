"""Test that models beat a constant baseline on held-out matches and have no target leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, upper, when

from creaseline.catalog import all_queries
from creaseline.plans.models import forecasts, queries, roles, styles
from creaseline.plans.models.queries import TRAIN_CUTOFF_DATE
from creaseline.plans.registries import latest_player_profiles
from creaseline.plans.staging import contested_matches, first_match_rows, latest_balls
from creaseline.sources.feeds import Feeds
from tests.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    rows_of,
    select,
)
from tests.made_up import ball, match

# Model name -> (reference SQL name for its deterministic columns, prediction column).
TRAINED_MODEL_OUTPUTS = {
    "chase_win_probability": ("scored_chases", "win_probability"),
    "innings_score_forecast": ("scored_innings", "predicted_runs"),
    "match_winner_model": ("scored_fixtures", "team1_win_probability"),
    "batter_style_clusters": ("batter_profiles", "cluster"),
    "player_role_model": ("role_splits", "predicted_role"),
}
MODELS = [*TRAINED_MODEL_OUTPUTS, "similar_batters"]


def run_and_check_model(spark, data_dir: str, name: str):
    """Run a model and return its output as a pandas DataFrame.

    Every column except the prediction is checked against the reference SQL.
    """
    query, (reference_name, prediction_col) = (
        all_queries()[name],
        TRAINED_MODEL_OUTPUTS[name],
    )
    result = query(spark, data_dir)
    assert_matches_reference_sql(
        result.drop(prediction_col), query, data_dir, reference_name
    )
    predictions = result.toArrow().to_pandas()
    assert len(predictions) and predictions[prediction_col].notna().all()
    return predictions


def mean_squared_error(predicted, actual) -> float:
    return ((predicted - actual) ** 2).mean()


def assert_same_forecasts(left, right, *columns: str) -> None:
    left, right = (
        np.array(sorted(rows_of(df.select(*columns)))) for df in (left, right)
    )
    assert len(left) > 50
    np.testing.assert_allclose(left, right, rtol=0, atol=1e-6)


@pytest.mark.parametrize("name", TRAINED_MODEL_OUTPUTS)
def test_edge_case_feeds_produce_non_null_predictions(spark, awkward_dir, name):
    run_and_check_model(spark, awkward_dir, name)


@pytest.mark.parametrize("name", MODELS)
def test_empty_feeds_produce_no_rows(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).isEmpty()


def test_chase_probability_beats_constant_baseline(spark, large_dir):
    overs = run_and_check_model(spark, large_dir, "chase_win_probability")
    assert overs.win_probability.between(0, 1).all()
    assert (
        mean_squared_error(overs.win_probability, overs.chaser_won)
        <= 0.7 * overs.chaser_won.var()
    )


def test_score_forecast_beats_constant_baseline(spark, large_dir):
    innings = run_and_check_model(spark, large_dir, "innings_score_forecast")
    assert (innings.predicted_runs >= innings.runs_at_10).all()
    rmse = mean_squared_error(innings.predicted_runs, innings.final_runs) ** 0.5
    assert rmse <= 0.75 * innings.final_runs.std()


def test_winner_model_beats_chance_baseline(spark, large_dir):
    matches = run_and_check_model(spark, large_dir, "match_winner_model")
    assert mean_squared_error(matches.team1_win_probability, matches.team1_won) <= 0.24


def test_role_model_accuracy_on_test_split(spark, large_dir):
    test_split = run_and_check_model(spark, large_dir, "player_role_model").query(
        "split == 'test'"
    )
    assert len(test_split) >= 100
    assert (test_split.predicted_role == test_split.known_role).mean() >= 0.75


def test_style_clusters_are_compact_and_converged(spark, large_dir):
    batters = run_and_check_model(spark, large_dir, "batter_style_clusters")
    profiles = batters.filter(like="_share")
    centroids = profiles.groupby(batters.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == batters.cluster).mean() >= 0.95
    within_cluster_variance = distances[np.arange(len(batters)), batters.cluster].mean()
    assert within_cluster_variance <= 0.55 * profiles.var(ddof=0).sum()


def test_identical_batter_profiles_share_one_cluster(book_of):
    scorebook = book_of([match()], [ball(batter=name) for name in ("Ash", "Bo")] * 60)
    clusters = styles.cluster_batting_styles(styles.batter_profiles(scorebook))
    assert_same_rows(clusters.select("player_name", "cluster"), [("Ash", 0), ("Bo", 0)])


def test_similar_batters_match_exact_nearest_neighbours(spark, large_dir):
    profiles = select(
        large_dir,
        """SELECT batter, avg((batsman_runs = 0)::INT), avg((batsman_runs = 1)::INT),
            avg((batsman_runs = 4)::INT), avg((batsman_runs = 6)::INT), avg(is_wicket::INT)
        FROM loaded_balls GROUP BY batter HAVING count(*) >= 60""",
    )
    points = np.array([profile[1:] for profile in sorted(profiles)])
    nearest_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[1:6] for point in points
    ]
    result = sorted(rows_of(queries.similar_batters(spark, large_dir)))
    np.testing.assert_allclose(
        [row[3] for row in result], np.ravel(nearest_distances), atol=1e-9
    )


def test_forecasts_ignore_future_deliveries_and_held_out_results(spark, sample_dir):
    feeds = Feeds(spark, sample_dir)
    matches = first_match_rows(feeds.matches)
    deliveries = latest_balls(feeds.deliveries)
    is_test = col("match_date") >= TRAIN_CUTOFF_DATE
    test_ids = [
        match_id for (match_id,) in rows_of(matches.where(is_test).select("match_id"))
    ]
    perturbed = matches.withColumn(
        "winner", when(is_test, upper("winner")).otherwise(col("winner"))
    )

    def with_late_sixes(inning: int):
        is_late = col("match_id").isin(test_ids) & expr(
            f"inning = {inning} AND over_num >= 10"
        )
        return deliveries.withColumn(
            "total_runs", when(is_late, 6).otherwise(col("total_runs"))
        )

    assert_same_forecasts(
        forecasts.innings_score_forecast(matches, deliveries, TRAIN_CUTOFF_DATE),
        forecasts.innings_score_forecast(
            perturbed, with_late_sixes(1), TRAIN_CUTOFF_DATE
        ),
        "match_id",
        "predicted_runs",
    )
    assert_same_forecasts(
        forecasts.chase_win_probability(matches, deliveries, TRAIN_CUTOFF_DATE).where(
            "over_num < 10"
        ),
        forecasts.chase_win_probability(
            perturbed, with_late_sixes(2), TRAIN_CUTOFF_DATE
        ).where("over_num < 10"),
        "match_id",
        "over_num",
        "win_probability",
    )


def test_winner_model_ignores_results_on_or_after_match_date(spark, sample_dir):
    matches = contested_matches(Feeds(spark, sample_dir).matches)
    latest_date = matches.agg(F.max("match_date")).first()[0]
    loser = expr("if(winner = team1, team2, team1)")
    perturbed = matches.withColumn(
        "winner", when(col("match_date") == latest_date, loser).otherwise(col("winner"))
    )
    expected, actual = (
        forecasts.match_winner_model(df, TRAIN_CUTOFF_DATE)
        for df in (matches, perturbed)
    )
    assert_same_forecasts(expected, actual, "match_id", "team1_win_probability")


def test_held_out_roles_do_not_leak_into_training(awkward):
    role = expr("if(quarter(dob) = 1, 'Secret', 'Bowler')")
    profiles = latest_player_profiles(awkward.player_updates).withColumn(
        "player_role", role
    )
    players = roles.predict_roles(awkward.deliveries, profiles)
    expected = [(split, "Bowler") for split in ("train", "test", "unlabelled")]
    assert_same_rows(players.select("split", "predicted_role").distinct(), expected)
