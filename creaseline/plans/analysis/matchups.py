"""Batter-bowler matchups and multidimensional scoring aggregates."""

from pyspark.sql import DataFrame

from creaseline.functions.columns import (
    aliased_columns,
    normalize_numeric_types,
    sum_columns,
)
from creaseline.functions.cricket import BALLS_PER_OVER, strike_rate
from creaseline.operators.joins import null_safe_join, versions_as_of
from creaseline.operators.ranking import with_rank
from creaseline.plans.registries import daily_profiles
from creaseline.plans.scorebook import Scorebook
from creaseline.session import materialize_checkpoint, materialize_parquet


def batter_bowler_matchups(scorebook: Scorebook) -> DataFrame:
    """Aggregate each batter's record against each bowler and rank the bowlers by dismissals."""
    matchup_totals = scorebook.match_totals(
        "batter",
        "bowler",
        balls="count(*)",
        runs="sum(batsman_runs)",
        dismissals="count_if(player_dismissed = batter)",
    )
    records = matchup_totals.groupBy("batter", "bowler").agg(
        *aliased_columns(matches="count(*)"),
        *sum_columns("balls", "runs", "dismissals"),
        *aliased_columns(strike_rate=strike_rate("sum(runs)", "sum(balls)")),
    )
    return with_rank(
        materialize_checkpoint(normalize_numeric_types(records)),
        ["batter"],
        "dismissals",
        "threat_rank",
    )


def style_matchups_as_of(scorebook: Scorebook, player_updates: DataFrame) -> DataFrame:
    """Aggregate scoring by batting style, bowling style and phase, using profiles as of match date."""
    matchup_totals = scorebook.match_totals(
        "batter",
        "bowler",
        "phase",
        balls="count(*)",
        runs="sum(batsman_runs)",
        wickets="count_if(is_wicket)",
    )
    matchup_totals = materialize_parquet(
        matchup_totals.drop("match_id", "season", "venue_name")
    )
    profiles = daily_profiles(player_updates, "player_name").select(
        "player_name", "valid_from", "batting_style", "bowling_style"
    )
    player_dates = matchup_totals.selectExpr(
        "stack(2, batter, bowler) AS player_name", "match_date"
    )
    styles = materialize_checkpoint(
        versions_as_of(
            player_dates, profiles, "player_name", "match_date", "valid_from"
        )
    )
    for role, style_col in (("batter", "batting_style"), ("bowler", "bowling_style")):
        role_styles = styles.selectExpr(
            f"player_name AS {role}", "match_date", style_col
        )
        matchup_totals = null_safe_join(
            matchup_totals, role_styles, [role, "match_date"]
        )
    return matchup_totals.groupBy("batting_style", "bowling_style", "phase").agg(
        *sum_columns("balls", "runs", "wickets"),
        *aliased_columns(strike_rate="100 * sum(runs) / sum(balls)"),
    )


def scoring_cube(scorebook: Scorebook) -> DataFrame:
    """Build a scoring cube over season, venue and phase, including all subtotals.

    ``rolled_up`` is the grouping ID bitmask (4 = season, 2 = venue, 1 = phase), which distinguishes
    subtotals from null dimension values. Balls are pre-aggregated per match and phase before the
    cube expands each row into eight grouping sets.
    """
    phase_totals = scorebook.match_totals(
        "phase", balls="count(*)", wickets="count_if(is_wicket)", runs="sum(total_runs)"
    )
    cube = phase_totals.cube("season", "venue_name", "phase").agg(
        *aliased_columns(rolled_up="grouping_id()", matches="count(DISTINCT match_id)"),
        *sum_columns("balls", "wickets", "runs"),
        *aliased_columns(run_rate=f"{BALLS_PER_OVER} * sum(runs) / sum(balls)"),
    )
    return cube.selectExpr("rolled_up", "* EXCEPT (rolled_up)")
