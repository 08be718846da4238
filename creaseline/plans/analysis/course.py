"""Over-by-over match progression, computed from the latest record for each ball."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from creaseline.functions.arithmetic import percentage
from creaseline.functions.columns import aliased_columns, normalize_numeric_types
from creaseline.functions.cricket import BALLS_PER_INNINGS, BALLS_PER_OVER


def match_scores(balls: DataFrame) -> DataFrame:
    """Return the total runs and batting team for each match's first and second innings."""
    innings_totals = balls.groupBy("match_id", "inning", "batting_team").agg(
        *aliased_columns(runs="sum(total_runs)")
    )
    return innings_totals.groupBy("match_id").agg(
        *aliased_columns(
            first_runs="sum(runs) FILTER (WHERE inning = 1)",
            second_runs="sum(runs) FILTER (WHERE inning = 2)",
            first_team="min(batting_team) FILTER (WHERE inning = 1)",
            second_team="min(batting_team) FILTER (WHERE inning = 2)",
        )
    )


def over_progression(balls: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute the running score after each over, plus runs needed and required rate in a chase.

    ``extra_aggs`` maps output column names to additional per-over SQL aggregates.
    """
    overs = balls.groupBy("match_id", "inning", "over_num").agg(
        *aliased_columns(
            over_runs="sum(total_runs)",
            over_wickets="count_if(is_wicket)",
            over_balls="count_if(is_legal)",
            **extra_aggs,
        )
    )
    running_window = Window.partitionBy("match_id", "inning").orderBy("over_num")
    first_innings_total = expr(
        "sum(if(inning = 1, over_runs, NULL)) OVER (PARTITION BY match_id)"
    )
    running_totals = overs.withColumns(
        {
            "score": F.sum("over_runs").over(running_window),
            "wickets_lost": F.sum("over_wickets").over(running_window),
            "legal_balls": F.sum("over_balls").over(running_window),
            "target": first_innings_total + 1,
        }
    )
    balls_left = f"({BALLS_PER_INNINGS} - legal_balls)"
    return running_totals.selectExpr(
        "* EXCEPT (over_balls, target)",
        "CASE WHEN inning = 2 THEN target - score END AS runs_needed",
        f"CASE WHEN runs_needed > 0 AND {balls_left} > 0 "
        f"THEN {BALLS_PER_OVER} * runs_needed / {balls_left} END AS required_rate",
    )


def expected_runs_table(balls: DataFrame) -> DataFrame:
    """Compute expected remaining first-innings runs by over and wickets lost before that over.

    The exact median is cheap: Spark merges counts per distinct value, and scores have low
    cardinality.
    """
    remaining_runs = (
        "sum(over_runs) OVER (PARTITION BY match_id ORDER BY over_num DESC)"
    )
    observations = over_progression(balls.filter("inning = 1")).selectExpr(
        "over_num",
        "wickets_lost - over_wickets AS wickets_lost",
        f"{remaining_runs} AS to_come",
    )
    return observations.groupBy("over_num", "wickets_lost").agg(
        *aliased_columns(
            observations="count(*)",
            mean_runs_to_come="sum(to_come) / count(*)",
            median_runs_to_come="median(to_come)",
        )
    )


def bat_first_advantage(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Compute each venue's bat-first win rate, lowest total defended and highest total chased."""
    decided_matches = (
        matches.join(match_scores(balls.filter("inning = 1")), "match_id")
        .dropna(subset=["venue_name", "winner", "first_team"])
        .withColumn("defended", expr("winner = first_team"))
    )
    venue_stats = decided_matches.groupBy("venue_name").agg(
        *aliased_columns(
            matches="count(*)",
            bat_first_wins="count_if(defended)",
            bat_first_pct=percentage("count_if(defended)", "count(*)"),
            lowest_defended="min(first_runs) FILTER (WHERE defended)",
            highest_chased="max(first_runs) FILTER (WHERE NOT defended)",
        )
    )
    return normalize_numeric_types(venue_stats)
