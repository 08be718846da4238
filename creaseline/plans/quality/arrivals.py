"""Checks for late-arriving and duplicate records in the deliveries feed."""

from pyspark.sql import DataFrame

from creaseline.functions.columns import (
    aliased_columns,
    normalize_numeric_types,
    sum_columns,
)
from creaseline.plans.staging import HAS_POSITION, latest_balls

# Balls that arrive more than this many days after their match count as late.
ON_TIME_DAYS = 7


def arrival_lag(matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Summarize the lag in days from match date to delivery load date for each season.

    The lag shows how long a report may still change and how long a stream should wait for late
    data. Percentiles are exact, and cheap because they are computed from a count per distinct lag.
    """
    arrivals = raw_deliveries.groupBy("match_id", "load_date").agg(
        *aliased_columns(balls="count(*)")
    )
    dated_matches = matches.filter("match_date IS NOT NULL").withColumnRenamed(
        "load_date", "match_loaded"
    )
    lag_sql = "datediff(load_date, match_date)"
    season_stats = (
        arrivals.join(dated_matches, "match_id")
        .groupBy("season")
        .agg(
            *sum_columns("balls"),
            *aliased_columns(
                late_balls=f"sum(if({lag_sql} > {ON_TIME_DAYS}, balls, 0))",
                balls_before_match_row="sum(if(load_date < match_loaded, balls, 0))",
                median_days=f"percentile({lag_sql}, 0.5, balls)",
                p99_days=f"percentile({lag_sql}, 0.99, balls)",
                max_days=f"max({lag_sql})",
            ),
        )
    )
    return normalize_numeric_types(season_stats)


def overcounted_matches(raw_deliveries: DataFrame) -> DataFrame:
    """Return matches with duplicate or corrected entries, which the standard reports overcount.

    ``surplus_runs`` is the raw run total minus the total from the latest entry of each ball.
    """
    entries = raw_deliveries.filter(HAS_POSITION)
    raw_totals = entries.groupBy("match_id").agg(
        *aliased_columns(entries="count(*)", sent_runs="coalesce(sum(total_runs), 0)")
    )
    deduplicated_totals = (
        latest_balls(entries)
        .groupBy("match_id")
        .agg(*aliased_columns(balls="count(*)", runs="sum(total_runs)"))
    )
    return (
        raw_totals.join(deduplicated_totals, "match_id")
        .filter("entries > balls")
        .selectExpr(
            "match_id", "entries", "balls", "runs", "sent_runs - runs AS surplus_runs"
        )
    )
