"""Pre-match and in-play forecasts. Each model is trained on matches before a cutoff date."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from creaseline.functions.columns import aliased_columns
from creaseline.functions.cricket import (
    BALLS_PER_OVER,
    OVERS_PER_INNINGS,
    WICKETS_PER_INNINGS,
)
from creaseline.operators.joins import null_safe_join
from creaseline.plans.analysis.course import over_progression
from creaseline.plans.analysis.results import team_results
from creaseline.plans.models.training import (
    RIDGE_PENALTY,
    assemble_features,
    train_test_split_by_date,
    predict_probability,
)
from creaseline.session import materialize_checkpoint

HALFWAY_OVER = 10

# The standard deviation of remaining runs grows with the square root of the balls left, so chase
# features use that scale. Half an over is added to keep it positive at the end of the innings.
BALLS_LEFT = (
    f"({BALLS_PER_OVER} * (greatest({OVERS_PER_INNINGS} - 1 - over_num, 0) + 0.5))"
)
WICKETS_LEFT = f"greatest({WICKETS_PER_INNINGS} - wickets_lost, 0)"
CHASE_FEATURES = {
    "ask": f"greatest(runs_needed, 0) / sqrt({BALLS_LEFT})",
    "time": f"sqrt({BALLS_LEFT})",
    "time_with_wickets": f"sqrt({BALLS_LEFT} * {WICKETS_LEFT})",
    "time_on_this_pitch": f"sqrt({BALLS_LEFT}) * (runs_needed + score)",
    "wickets": f"log1p({WICKETS_LEFT})",
}

HALFWAY_FEATURES = {
    "runs": "runs_at_10",
    "wickets": "wickets_at_10",
    "collapse": "wickets_at_10 * wickets_at_10",
    "boundaries": "boundaries_at_10",
}

# Each feature is team 1's value minus team 2's.
TOSS_FEATURES = {
    "record": "team1_record - team2_record",
    "at_home": "team1_at_home - team2_at_home",
    "toss": "INT(toss_winner = team1) - INT(toss_winner = team2)",
    "bats_first": "(INT(toss_winner = team1) - INT(toss_winner = team2))"
    " * CASE lower(trim(toss_decision)) WHEN 'bat' THEN 1 WHEN 'field' THEN -1 END",
}

# Smoothing pseudocount that shrinks win rates toward 50% for teams with few matches.
PRIOR_MATCHES = 4


def chase_win_probability(
    matches: DataFrame, balls: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the chasing team's win probability after each over of matches on or after ``cutoff``."""
    overs = over_progression(balls.filter("inning IN (1, 2)"), team="min(batting_team)")
    chases = (
        overs.withColumn(
            "chaser", expr("min(team) OVER (PARTITION BY match_id, inning)")
        )
        .join(matches.select("match_id", "match_date", "winner"), "match_id")
        .withColumn("chaser_won", expr("winner = chaser"))
        .dropna(subset=["runs_needed", "chaser_won"])
    )
    train_df, test_df = train_test_split_by_date(
        assemble_features(chases, CHASE_FEATURES), cutoff
    )
    return predict_probability(
        train_df, test_df, "chaser_won", "win_probability"
    ).select("match_id", "over_num", "runs_needed", "chaser_won", "win_probability")


def innings_score_forecast(
    matches: DataFrame, balls: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the first-innings total from halfway statistics for matches on or after ``cutoff``."""
    is_first_half = f"over_num < {HALFWAY_OVER}"
    innings = (
        balls.filter("inning = 1")
        .groupBy("match_id")
        .agg(
            *aliased_columns(
                runs_at_10=f"sum(if({is_first_half}, total_runs, 0))",
                wickets_at_10=f"count_if({is_first_half} AND is_wicket)",
                boundaries_at_10=f"count_if({is_first_half} AND (is_boundary_four OR is_boundary_six))",
                final_runs="sum(total_runs)",
                last_over="max(over_num)",
            )
        )
        .filter(f"last_over >= {HALFWAY_OVER}")
        .join(matches.select("match_id", "match_date"), "match_id")
    )
    train_df, test_df = train_test_split_by_date(
        assemble_features(innings, HALFWAY_FEATURES), cutoff
    )
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", expr("2D * runs_at_10"))
    else:
        model = LinearRegression(labelCol="final_runs", regParam=RIDGE_PENALTY).fit(
            train_df
        )
        predictions = model.transform(test_df)
    return predictions.selectExpr(
        "match_id",
        "runs_at_10",
        "wickets_at_10",
        "final_runs",
        "greatest(prediction, runs_at_10) AS predicted_runs",
    )


def match_winner_model(matches: DataFrame, cutoff: date) -> DataFrame:
    """Predict team 1's win probability at the toss for matches on or after ``cutoff``.

    To avoid data leakage, a team's win rate and share of matches at the venue use earlier dates only.
    """
    match_features = dated_matches = materialize_checkpoint(
        matches.filter("match_date IS NOT NULL")
    )
    results = team_results(dated_matches)
    team_history = _prior_results_by_day(results, "team_name")
    venue_history = _prior_results_by_day(results, "team_name", "venue_name").drop(
        "wins"
    )
    prior_stats = materialize_checkpoint(
        null_safe_join(
            venue_history.withColumnRenamed("played", "visits"),
            team_history,
            ["team_name", "match_date"],
        )
    )
    for team in ("team1", "team2"):
        team_features = prior_stats.selectExpr(
            f"team_name AS {team}",
            "venue_name",
            "match_date",
            f"(wins - played / 2) / (played + {PRIOR_MATCHES}) AS {team}_record",
            f"nvl2(venue_name, visits, 0) / (played + {PRIOR_MATCHES}) AS {team}_at_home",
        )
        match_features = null_safe_join(
            match_features, team_features, [team, "venue_name", "match_date"]
        )
    match_features = match_features.withColumn("team1_won", expr("winner = team1"))
    train_df, test_df = train_test_split_by_date(
        assemble_features(match_features, TOSS_FEATURES), cutoff
    )
    return predict_probability(
        train_df, test_df, "team1_won", "team1_win_probability"
    ).select("match_id", "team1", "team2", "team1_won", "team1_win_probability")


def _prior_results_by_day(results: DataFrame, *group_keys: str) -> DataFrame:
    """Compute cumulative ``played`` and ``wins`` counts before each match date.

    Results are pre-aggregated so that each window partition has only one row per date.
    """
    daily_totals = results.groupBy(*group_keys, "match_date").agg(
        *aliased_columns(played="count(*)", wins="count_if(won)")
    )
    running_window = Window.partitionBy(*group_keys).orderBy("match_date")
    return daily_totals.withColumns(
        {
            name: F.sum(name).over(running_window) - col(name)
            for name in ("played", "wins")
        }
    )
