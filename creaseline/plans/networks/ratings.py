"""Ratings adjusted for opponent strength.

Each algorithm pre-aggregates balls or matches by opponent pair, then iterates on the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creaseline.functions.columns import aliased_columns, sum_columns
from creaseline.functions.cricket import BALLS_PER_OVER
from creaseline.operators.graphs import pagerank
from creaseline.operators.iteration import iterate
from creaseline.operators.joins import null_safe_join
from creaseline.plans.analysis.results import team_results
from creaseline.plans.scorebook import Scorebook
from creaseline.session import materialize_parquet


def dismissal_pagerank(balls: DataFrame, iterations: int = 20) -> DataFrame:
    """Run PageRank on edges from dismissed player to bowler, weighted by dismissal count."""
    dismissals = balls.filter("player_dismissed != bowler")
    edges = dismissals.groupBy(
        *aliased_columns(source="player_dismissed", target="bowler")
    )
    return pagerank(
        edges.agg(*aliased_columns(weight="count(*)")), iterations
    ).selectExpr(
        "node AS player_name",
        "weight_in AS wickets_taken",
        "weight_out AS times_out",
        "score",
    )


def team_strength_ratings(
    contested_matches: DataFrame, iterations: int = 20
) -> DataFrame:
    """Fit Bradley-Terry strengths, where strength a beats strength b with probability a / (a + b).

    Uses the updates from Hunter, "MM Algorithms for Generalized Bradley-Terry Models" (2004).
    Pseudocounts of one win and one loss against strength 1 keep an unbeaten team's rating finite.
    """
    matchup_keys = aliased_columns(
        low="least(team1, team2)", high="greatest(team1, team2)"
    )
    head_to_head = materialize_parquet(
        team_results(contested_matches)
        .groupBy("team_name", *matchup_keys)
        .agg(*aliased_columns(matches="count(*)", wins="count_if(won)"))
    )

    def update_strengths(teams: DataFrame) -> DataFrame:
        denominator = "2 / (max(strength) + 1) + sum(matches / both_strengths)"
        return (
            null_safe_join(
                head_to_head, teams.select("team_name", "strength"), ["team_name"]
            )
            .withColumn(
                "both_strengths", expr("sum(strength) OVER (PARTITION BY low, high)")
            )
            .groupBy("team_name")
            .agg(
                *sum_columns("matches", "wins"),
                *aliased_columns(strength=f"(sum(wins) + 1) / ({denominator})"),
            )
        )

    return iterate(
        head_to_head.selectExpr("team_name", "1D AS strength").distinct(),
        update_strengths,
        iterations,
    )


def adjusted_player_ratings(
    scorebook: Scorebook, iterations: int = 10, prior_balls: int = 50
) -> DataFrame:
    """Estimate each player's strike rate and economy rate against average opponents.

    Runs per ball are modelled as the global mean plus batter and bowler effects, fitted by
    alternating least squares. A prior of ``prior_balls`` average balls shrinks estimates from
    small samples towards the mean.
    """
    match_totals = scorebook.match_totals(
        "batter", "bowler", balls="count(*)", runs="sum(batsman_runs)"
    )
    matchups = materialize_parquet(
        match_totals.groupBy("batter", "bowler").agg(*sum_columns("balls", "runs"))
    )
    mean_sql = (
        f"{matchups.selectExpr('coalesce(sum(runs) / sum(balls), 0)').first()[0]!r}D"
    )

    def fit_effects(role_col: str, opponents: DataFrame) -> DataFrame:
        opponent_col = opponents.columns[0]
        residual_sql = f"sum(runs - balls * ({mean_sql} + effect))"
        return (
            null_safe_join(
                matchups, opponents.select(opponent_col, "effect"), [opponent_col]
            )
            .groupBy(role_col)
            .agg(
                *sum_columns("balls"),
                *aliased_columns(
                    effect=f"{residual_sql} / (sum(balls) + {prior_balls:d})"
                ),
            )
        )

    initial_effects = matchups.selectExpr("bowler", "0D AS effect").distinct()
    bowler_effects = iterate(
        initial_effects,
        lambda effects: fit_effects("bowler", fit_effects("batter", effects)),
        iterations - 1,
    )
    batter_effects = materialize_parquet(fit_effects("batter", bowler_effects))
    batting = batter_effects.selectExpr(
        "batter AS player_name",
        "balls AS balls_faced",
        f"100 * ({mean_sql} + effect) AS adjusted_strike_rate",
    )
    bowling = fit_effects("bowler", batter_effects).selectExpr(
        "bowler AS player_name",
        "balls AS balls_bowled",
        f"{BALLS_PER_OVER} * ({mean_sql} + effect) AS adjusted_economy",
    )
    count_cols = ["balls_faced", "balls_bowled"]
    ratings = batting.join(bowling, "player_name", "full").fillna(0, count_cols)
    return ratings.select(
        "player_name", *count_cols, "adjusted_strike_rate", "adjusted_economy"
    )
