"""Scoring consistency checks. All expect input deduplicated to the latest entry per ball."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creaseline.functions.columns import aliased_columns
from creaseline.functions.cricket import BALLS_PER_OVER, OVERS_PER_INNINGS
from creaseline.plans.analysis.course import match_scores
from creaseline.plans.staging import POSITION_COLUMNS

STATUS_SQL = """
    CASE
        WHEN row_no IS NULL THEN 'no_match_row'
        WHEN winner IS NULL THEN 'no_result'
        WHEN first_runs IS NULL OR second_runs IS NULL THEN 'missing_innings'
        WHEN first_runs = second_runs THEN 'tie'
        WHEN winner IS DISTINCT FROM if(first_runs > second_runs, first_team, second_team)
            THEN 'winner_differs'
        WHEN first_runs > second_runs AND win_by_runs != first_runs - second_runs
            THEN 'margin_differs'
        ELSE 'ok'
    END
"""

# SQL predicates that detect inconsistent fields within a single ball.
ANOMALY_CONDITIONS = {
    "total_is_not_the_sum": "total_runs != batsman_runs + extra_runs",
    "extras_of_no_kind": "extra_runs != 0 AND NOT (is_wide OR is_no_ball OR is_bye OR is_leg_bye)",
    "bat_runs_off_a_wide": "is_wide AND batsman_runs != 0",
    "negative_runs": "least(batsman_runs, extra_runs, total_runs) < 0",
    "nobody_dismissed": "is_wicket AND player_dismissed IS NULL",
    "dismissed_player_not_batting": "player_dismissed NOT IN (batter, non_striker)",
}


def scoring_anomalies(balls: DataFrame) -> DataFrame:
    """Return one row per ball and uncorrected ``anomaly``."""
    anomalies_sql = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in ANOMALY_CONDITIONS.items()
    )
    invalid_balls = balls.filter(f"coalesce({anomalies_sql}) IS NOT NULL")
    anomalies = invalid_balls.selectExpr(
        *POSITION_COLUMNS, "entry_no", f"explode(array({anomalies_sql})) AS anomaly"
    )
    return anomalies.filter("anomaly IS NOT NULL")


def result_reconciliation(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Reconcile declared results against ball-by-ball totals for every match in either source."""
    matches_with_scores = matches.join(match_scores(balls), "match_id", "full")
    return matches_with_scores.selectExpr(
        "match_id", "winner", "first_runs", "second_runs", f"{STATUS_SQL} AS status"
    )


def irregular_overs(balls: DataFrame) -> DataFrame:
    """Return overs that are too long or short, skip a ball number or lack exactly one bowler.

    The last over of an innings may be short. Overs with an out-of-range number are also returned.
    """
    overs = balls.groupBy("match_id", "inning", "over_num").agg(
        *aliased_columns(
            legal_balls="count_if(is_legal)",
            missing_balls="greatest(max(ball_num), 0) - count_if(ball_num >= 1)",
            bowlers="count(DISTINCT bowler)",
        )
    )
    is_last_over = expr("over_num = max(over_num) OVER (PARTITION BY match_id, inning)")
    return overs.withColumn("last_over", is_last_over).filter(
        f"""legal_balls > {BALLS_PER_OVER} OR (legal_balls < {BALLS_PER_OVER} AND NOT last_over)
        OR missing_balls > 0 OR bowlers != 1
        OR over_num NOT BETWEEN 0 AND {OVERS_PER_INNINGS - 1}"""
    )
