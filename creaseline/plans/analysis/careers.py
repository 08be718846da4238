"""Career statistics.

The data is skewed: a placeholder batter name appears in half of all matches, so these queries
avoid sorting a whole career in a single task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, row_number

from creaseline.functions.arithmetic import ratio
from creaseline.functions.columns import (
    aliased_columns,
    normalize_numeric_types,
    sum_columns,
)
from creaseline.functions.cricket import run_rate, strike_rate
from creaseline.operators.joins import semi_join
from creaseline.operators.ranking import first_n_per_key, with_rank
from creaseline.operators.running import with_running_totals, with_trailing_window
from creaseline.plans.reports.form import RECENT_MATCHES, batter_scores
from creaseline.plans.scorebook import Scorebook
from creaseline.session import materialize_checkpoint, materialize_parquet

CAREER_ORDER = ("match_date", "match_id")


def career_records(scorebook: Scorebook) -> DataFrame:
    """Aggregate each player's career batting and bowling statistics in one scan of the balls."""
    matchup_totals = scorebook.match_totals(
        "batter",
        "bowler",
        balls="count(*)",
        runs="sum(batsman_runs)",
        legal="count_if(is_legal)",
        conceded="sum(total_runs) FILTER (WHERE is_legal)",
        wickets="count_if(is_legal AND is_wicket)",
    )
    player_rows = matchup_totals.selectExpr(
        *CAREER_ORDER,
        "stack(2, batter, balls, runs, 0L, 0L, 0L, bowler, 0L, 0L, legal, conceded, wickets) "
        "AS (player_name, balls_faced, runs, balls_bowled, conceded, wickets)",
    )
    sum_exprs = sum_columns(
        "balls_faced", "runs", "balls_bowled", "conceded", "wickets"
    )
    careers = (
        player_rows.groupBy("player_name", *CAREER_ORDER)
        .agg(*sum_exprs)
        .groupBy("player_name")
        .agg(
            *aliased_columns(
                matches="count(*)",
                first_date="min(match_date)",
                last_date="max(match_date)",
            ),
            *sum_columns("balls_faced", "runs"),
            *aliased_columns(
                best_match_runs="max(runs) FILTER (WHERE balls_faced > 0)",
                strike_rate=strike_rate("sum(runs)", "sum(balls_faced)"),
            ),
            *sum_columns("balls_bowled", "wickets"),
            *aliased_columns(economy=run_rate("sum(conceded)", "sum(balls_bowled)")),
        )
    )
    return normalize_numeric_types(careers)


def rolling_player_form(
    scorebook: Scorebook, last_n: int = RECENT_MATCHES
) -> DataFrame:
    """Compute each batter's rolling and career-to-date average runs after every match."""
    scores = batter_scores(scorebook).selectExpr(
        "player_name", *CAREER_ORDER, "runs AS match_runs"
    )
    careers = with_running_totals(
        scores, ["player_name"], CAREER_ORDER, match_no="1", career_runs="match_runs"
    )

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_runs": lag("match_runs").over(window),
            "recent_runs": F.sum("match_runs").over(window.rowsBetween(1 - last_n, 0)),
        }

    form = with_trailing_window(
        careers, ["player_name"], "match_no", last_n, build_rolling_columns
    ).select(
        "player_name",
        "match_id",
        "match_date",
        "match_no",
        "match_runs",
        "previous_runs",
        *aliased_columns(
            avg_last_5=ratio("recent_runs", f"least(match_no, {last_n:d})"),
            career_avg=ratio("career_runs", "match_no"),
        ),
    )
    return normalize_numeric_types(
        form.withColumn("form_delta", expr("avg_last_5 - career_avg"))
    )


def career_milestones(
    matches: DataFrame, balls: DataFrame, run_interval: int = 500
) -> DataFrame:
    """Find the ball on which a batter first reached each multiple of ``run_interval`` career runs.

    Running totals are computed at match level first, so only the few matches that could contain
    a milestone need a ball-by-ball window.
    """
    batter_balls = balls.filter("batter IS NOT NULL").withColumnRenamed(
        "batter", "player_name"
    )
    scores = batter_balls.groupBy("match_id", "player_name").agg(
        *aliased_columns(
            runs="sum(batsman_runs)",
            balls="count(*)",
            gained="sum(greatest(batsman_runs, 0))",
        )
    )
    dated_scores = scores.join(matches.select(*CAREER_ORDER).dropna(), "match_id")
    careers = with_running_totals(
        dated_scores,
        ["player_name"],
        CAREER_ORDER,
        runs_after="runs",
        balls_after="balls",
    )
    candidate_matches = careers.selectExpr(
        "player_name",
        *CAREER_ORDER,
        "runs_after - runs AS runs_before",
        "balls_after - balls AS balls_before",
        f"greatest(runs_before, 0) DIV {run_interval:d} + 1 AS first_step",
        f"(runs_before + gained) DIV {run_interval:d} AS last_step",
    )
    candidate_matches = materialize_parquet(
        candidate_matches.filter("first_step <= last_step")
    )

    running_window = Window.partitionBy("match_id", "player_name").orderBy(
        "inning", "over_num", "ball_num"
    )
    qualifying_balls = (
        semi_join(batter_balls, candidate_matches, ["match_id"])
        .join(candidate_matches, ["match_id", "player_name"])
        .withColumns(
            {
                "career_runs": col("runs_before")
                + F.sum("batsman_runs").over(running_window),
                "career_balls": col("balls_before") + row_number().over(running_window),
            }
        )
        .withColumn("step", expr("explode(sequence(first_step, last_step))"))
        .selectExpr(
            "player_name",
            f"step * {run_interval:d} AS milestone",
            "match_id",
            "match_date",
            "inning",
            "over_num",
            "ball_num",
            "career_runs",
            "career_balls",
        )
        .filter("career_runs >= milestone")
    )
    return first_n_per_key(
        qualifying_balls, ["player_name", "milestone"], ["career_balls"]
    )


def fielding_leaderboard(scorebook: Scorebook) -> DataFrame:
    """Rank fielders, including substitutes, by total catches, run-outs and stumpings per season."""
    kind_expr = "lower(dismissal_kind)"
    fielding_credits = scorebook.match_totals(
        "dismissal_kind",
        "fielder",
        "bowler",
        where=f"{kind_expr} IN ('caught', 'caught and bowled', 'run out', 'stumped')",
        credits="count(*)",
    ).withColumn(
        "player_name", expr(f"if({kind_expr} = 'caught and bowled', bowler, fielder)")
    )
    season_totals = (
        fielding_credits.filter("player_name IS NOT NULL")
        .groupBy("player_name", "season")
        .agg(
            *aliased_columns(
                catches=f"sum(if({kind_expr} LIKE 'caught%', credits, 0))",
                run_outs=f"sum(if({kind_expr} = 'run out', credits, 0))",
                stumpings=f"sum(if({kind_expr} = 'stumped', credits, 0))",
                dismissals="sum(credits)",
            )
        )
    )
    return with_rank(
        materialize_checkpoint(season_totals), ["season"], "dismissals", "season_rank"
    )
