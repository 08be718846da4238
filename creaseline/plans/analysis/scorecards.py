"""Innings scorecards, computed from the latest record for each ball.

``latest_balls`` partitions by match and a match has only a few hundred balls, so the windows and
aggregations here are small and need no additional shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_if, expr, row_number

from creaseline.functions.columns import (
    aliased_columns,
    normalize_numeric_types,
    sum_columns,
)
from creaseline.functions.cricket import BALLS_PER_OVER, credited_to_bowler

INNINGS = ("match_id", "inning")
HAT_TRICK = 3
BATTING_AGGREGATES = {
    "runs": "sum(batsman_runs)",
    "balls_faced": "count_if(NOT is_wide)",
    "fours": "count_if(is_boundary_four)",
    "sixes": "count_if(is_boundary_six)",
}


def batting_scorecards(balls: DataFrame) -> DataFrame:
    """Return batting position, runs and dismissal for every striker or non-striker in an innings."""
    innings_window = Window.partitionBy(*INNINGS).orderBy("over_num", "ball_num")
    numbered_balls = balls.withColumn("ball_no", row_number().over(innings_window))
    # Pre-aggregate by striker and non-striker, keeping each dismissal in a separate row.
    dismissal_expr = (
        "nvl2(player_dismissed, struct(ball_no, dismissal_kind, bowler, fielder), NULL)"
    )
    pair_totals = numbered_balls.groupBy(
        *INNINGS,
        "batter",
        "non_striker",
        "player_dismissed",
        *aliased_columns(fall=dismissal_expr),
    ).agg(*aliased_columns(first_ball="min(ball_no)", **BATTING_AGGREGATES))

    player_rows = pair_totals.selectExpr(
        "*",
        "stack(3, batter, 2L * first_ball, true, NULL, "
        "non_striker, 2L * first_ball + 1, false, NULL, "
        "player_dismissed, NULL, false, fall) AS (player_name, seen_at, on_strike, own_fall)",
    )
    on_strike_aggs = {
        name: f"sum(if(on_strike, {name}, 0))" for name in BATTING_AGGREGATES
    }
    batter_totals = (
        player_rows.filter("player_name IS NOT NULL")
        .groupBy(*INNINGS, "player_name")
        .agg(
            *aliased_columns(
                came_in="min(seen_at)", out="min(own_fall)", **on_strike_aggs
            )
        )
        .filter("came_in IS NOT NULL")
    )
    position = row_number().over(Window.partitionBy(*INNINGS).orderBy("came_in"))
    return normalize_numeric_types(
        batter_totals.withColumn("batting_position", position)
    ).selectExpr(
        *INNINGS,
        "player_name",
        "batting_position",
        *BATTING_AGGREGATES,
        "out IS NOT NULL AS dismissed",
        "out.dismissal_kind",
        "out.bowler",
        "out.fielder",
    )


def bowling_figures(balls: DataFrame) -> DataFrame:
    """Compute bowling figures per innings, excluding byes from runs and run-outs from wickets."""
    bowler_balls = balls.filter("bowler IS NOT NULL").select(
        "*",
        *aliased_columns(
            conceded="total_runs - bye_runs", took=credited_to_bowler("dismissal_kind")
        ),
    )
    overs = bowler_balls.groupBy(*INNINGS, "bowler", "over_num").agg(
        *aliased_columns(
            legal_balls="count_if(is_legal)",
            runs_conceded="sum(conceded)",
            wickets="count_if(took)",
            dot_balls="count_if(is_legal AND conceded = 0)",
        )
    )
    return overs.groupBy(*INNINGS, "bowler").agg(
        *sum_columns("legal_balls", "runs_conceded", "wickets", "dot_balls"),
        *aliased_columns(
            maidens=f"count_if(legal_balls >= {BALLS_PER_OVER} AND runs_conceded = 0)"
        ),
    )


def hat_tricks(balls: DataFrame) -> DataFrame:
    """Find streaks of three or more wickets on a bowler's consecutive legal balls in a match."""
    bowler_window = Window.partitionBy("match_id", "bowler").orderBy(
        "inning", "over_num", "ball_num"
    )
    # Gaps and islands: wickets in the same streak share a count of prior non-wicket balls.
    wickets = (
        balls.filter("is_legal AND bowler IS NOT NULL")
        .withColumn("took", credited_to_bowler("dismissal_kind"))
        .withColumn("misses", expr("count_if(NOT took)").over(bowler_window))
        .filter("took")
    )
    return (
        wickets.groupBy("match_id", "bowler", "misses")
        .agg(
            *aliased_columns(
                start="min(struct(inning, over_num, ball_num))", wickets="count(*)"
            )
        )
        .filter(f"wickets >= {HAT_TRICK}")
        .select("match_id", "bowler", "start.*", "wickets")
    )


def partnerships(balls: DataFrame) -> DataFrame:
    """Split each innings into partnerships after every wicket, with the score when each ended."""
    preceding_window = (
        Window.partitionBy(*INNINGS)
        .orderBy("over_num", "ball_num")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partnership_totals = (
        balls.withColumn(
            "partnership_no", count_if("is_wicket").over(preceding_window) + 1
        )
        .groupBy(*INNINGS, "partnership_no")
        .agg(
            *aliased_columns(
                opening="min(struct(over_num, ball_num, batter, non_striker))",
                runs="sum(total_runs)",
                balls="count(*)",
                ended_by_wicket="bool_or(is_wicket)",
                end_over="max(over_num)",
            )
        )
    )
    return partnership_totals.selectExpr(
        *INNINGS,
        "partnership_no",
        "opening.batter AS first_batter",
        "opening.non_striker AS first_non_striker",
        "runs",
        "balls",
        "ended_by_wicket",
        "end_over",
        "sum(runs) OVER (PARTITION BY match_id, inning ORDER BY partnership_no) AS score_at_end",
    )
