"""Venue scoring and toss impact reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc, desc_nulls_first

from creaseline.functions.arithmetic import bucketize, mean, percentage
from creaseline.functions.columns import aliased_columns, normalize_numeric_types
from creaseline.plans.reports.teams import get_decided_matches
from creaseline.plans.scorebook import Scorebook, in_season

# Labels for a mean first-innings total below, between and above the two bounds.
PITCH_LABELS = ("Bowling Friendly", "Balanced", "Batting Paradise")
PITCH_BOUNDS = ("145", "175")

SCORING_ROW_LIMIT = 15
SCORING_MIN_MATCHES = 2
TOSS_ROW_LIMIT = 20
TOSS_MIN_MATCHES = 3


def aggregate_by_venue(
    book: Scorebook,
    innings: DataFrame,
    group_cols: Sequence[str],
    min_matches: int,
    **aggs: Column,
) -> DataFrame:
    """Aggregate ``innings`` for each venue with at least ``min_matches`` matches and add its city."""
    venue_stats = (
        innings.filter("venue_name IS NOT NULL")
        .groupBy(*group_cols, "venue_name")
        .agg(*aliased_columns(total_matches="count(DISTINCT match_id)", **aggs))
        .filter(f"total_matches >= {min_matches:d}")
    )
    return venue_stats.join(book.venues(), "venue_name").select(
        *group_cols, "venue_name", "city", "total_matches", *aggs
    )


def venue_pitch_report(book: Scorebook, min_matches: int = 5) -> DataFrame:
    """Compare first- and second-innings scores at each venue and classify its pitch."""
    venue_stats = aggregate_by_venue(
        book,
        book.innings(),
        (),
        min_matches,
        avg_1st_innings=mean("total_runs", 1, where="inning = 1"),
        avg_2nd_innings=mean("total_runs", 1, where="inning = 2"),
        avg_pp_runs=mean("powerplay_runs", 1),
        avg_death_runs=mean("death_runs", 1),
        avg_run_rate=mean("run_rate"),
    )
    report = venue_stats.select(
        "venue_name",
        "city",
        "total_matches",
        "avg_1st_innings",
        "avg_2nd_innings",
        *aliased_columns(scoring_diff="avg_1st_innings - avg_2nd_innings"),
        "avg_pp_runs",
        "avg_death_runs",
        "avg_run_rate",
        *aliased_columns(
            pitch_type_label=bucketize("avg_1st_innings", *PITCH_BOUNDS, PITCH_LABELS)
        ),
    )
    return normalize_numeric_types(report).orderBy(
        desc_nulls_first("avg_1st_innings"), "venue_name"
    )


def scoring_by_venue(
    book: Scorebook,
    innings: DataFrame,
    group_cols: Sequence[str] = (),
    min_matches: int = SCORING_MIN_MATCHES,
) -> DataFrame:
    """Compute the mean innings score, run rate and powerplay runs per venue."""
    aggs = {
        "avg_score": mean("total_runs", 1),
        "avg_rr": mean("run_rate"),
        "avg_pp": mean("powerplay_runs", 1),
    }
    return normalize_numeric_types(
        aggregate_by_venue(book, innings, group_cols, min_matches, **aggs)
    )


def scoring_order() -> list[Column]:
    """Return sort keys for the highest mean score first, breaking ties by venue name."""
    return [desc("avg_score"), asc("venue_name")]


def venue_scoring(
    book: Scorebook,
    season: int | None = None,
    min_matches: int = SCORING_MIN_MATCHES,
    limit: int = SCORING_ROW_LIMIT,
) -> DataFrame:
    """Return the highest-scoring venues for one season or across all seasons."""
    innings = in_season(book.for_season(season).innings(), season)
    venue_stats = scoring_by_venue(book, innings, (), min_matches)
    return venue_stats.orderBy(*scoring_order()).limit(limit)


def toss_outcomes(
    decided_matches: DataFrame,
    group_cols: Sequence[str] = (),
    min_matches: int = TOSS_MIN_MATCHES,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the toss winner's win rate for each venue and toss decision with enough matches."""
    toss_wins_expr = "count_if(toss_winner = winner)"
    outcomes = (
        decided_matches.filter("venue_name IS NOT NULL")
        .groupBy(*group_cols, "venue_name", "toss_decision")
        .agg(
            *aliased_columns(total="count(*)", toss_wins=toss_wins_expr),
            *aliased_columns(
                win_pct=percentage(toss_wins_expr, "count(*)"), **extra_aggs
            ),
        )
    )
    return normalize_numeric_types(outcomes.filter(f"total >= {min_matches:d}"))


def toss_order() -> list[Column]:
    """Return sort keys for the highest win rate first, breaking ties by venue and toss decision."""
    return [desc("win_pct"), asc("venue_name"), asc_nulls_last("toss_decision")]


def toss_analysis(
    book: Scorebook,
    season: int | None = None,
    min_matches: int = TOSS_MIN_MATCHES,
    limit: int = TOSS_ROW_LIMIT,
) -> DataFrame:
    """Return the top (venue, toss decision) pairs by the toss winner's win rate."""
    outcomes = toss_outcomes(
        in_season(get_decided_matches(book), season), (), min_matches
    )
    return outcomes.orderBy(*toss_order()).limit(limit)


def toss_impact_by_venue(book: Scorebook, min_matches: int = 10) -> DataFrame:
    """Return toss outcomes for each venue and decision with at least ``min_matches`` matches.

    Mean victory margins cover all match winners, regardless of who won the toss.
    """
    outcomes = toss_outcomes(
        get_decided_matches(book),
        min_matches=min_matches,
        avg_win_by_runs=mean("win_by_runs", 1, where="win_by_runs > 0"),
        avg_win_by_wickets=mean("win_by_wickets", 1, where="win_by_wickets > 0"),
    )
    return (
        outcomes.join(book.venues(), "venue_name")
        .orderBy(*toss_order())
        .selectExpr(
            "venue_name",
            "city",
            "toss_decision",
            "total AS total_matches",
            "toss_wins",
            "win_pct AS win_pct_after_toss",
            "avg_win_by_runs",
            "avg_win_by_wickets",
        )
    )
