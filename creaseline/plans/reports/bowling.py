"""Bowling reports.

Only legal deliveries are counted, and all of their runs and wickets are attributed to the
bowler. ``bowling_average`` is balls per wicket. For figures under standard scoring rules, see
``analysis.scorecards.bowling_figures``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from creaseline.functions.arithmetic import ratio
from creaseline.functions.columns import (
    aliased_columns,
    normalize_numeric_types,
    sum_columns,
)
from creaseline.functions.cricket import run_rate
from creaseline.operators.ranking import with_rank, top_n_with_ties
from creaseline.plans.reports.players import (
    LEADERBOARD_SIZE,
    get_player_card,
    leaderboard_order,
)
from creaseline.plans.scorebook import Scorebook, in_season
from creaseline.session import materialize_checkpoint

LEADERBOARD_COLUMNS = (
    "player_name",
    "season",
    "matches",
    "wickets",
    "economy",
    "balls_per_wicket AS bowling_average",
)


def aggregate_bowling_seasons(book: Scorebook) -> DataFrame:
    """Aggregate bowling totals and rates per current player and season."""
    match_totals = book.match_totals(
        "bowler",
        where="is_legal",
        balls="count(*)",
        runs="sum(total_runs)",
        wickets="count_if(is_wicket)",
        pp_balls="count_if(phase = 'Powerplay')",
        pp_runs="sum(total_runs) FILTER (WHERE phase = 'Powerplay')",
        death_balls="count_if(phase = 'Death')",
        death_runs="sum(total_runs) FILTER (WHERE phase = 'Death')",
    )
    season_stats = match_totals.groupBy(
        *aliased_columns(player_name="bowler"), "season"
    ).agg(
        *sum_columns("balls", "runs", "wickets"),
        *aliased_columns(
            matches="count(*)",
            economy=run_rate("sum(runs)", "sum(balls)"),
            pp_economy=run_rate("sum(pp_runs)", "sum(pp_balls)"),
            death_economy=run_rate("sum(death_runs)", "sum(death_balls)"),
            balls_per_wicket=ratio("sum(balls)", "sum(wickets)"),
        ),
    )
    return book.only_current(season_stats)


def bowling_leaderboard(book: Scorebook, lazy: bool = False) -> DataFrame:
    """Rank bowlers by wickets within each season.

    Ranking reads the totals twice, so they are checkpointed. Views set ``lazy`` to skip this.
    """
    season_stats = aggregate_bowling_seasons(book).selectExpr(*LEADERBOARD_COLUMNS)
    season_stats = season_stats if lazy else materialize_checkpoint(season_stats)
    return normalize_numeric_types(
        with_rank(season_stats, ["season"], "wickets", "season_rank")
    )


def top_bowlers(
    book: Scorebook, season: int | None = None, top: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top bowlers by wickets for one season or for each season, including ties."""
    season_stats = in_season(
        aggregate_bowling_seasons(book.for_season(season)), season
    ).selectExpr(*LEADERBOARD_COLUMNS)
    leaders = top_n_with_ties(season_stats, ["season"], "wickets", top, "season_rank")
    return normalize_numeric_types(leaders).orderBy(*leaderboard_order())


def bowling_phase_economy(
    book: Scorebook, min_balls: int = 120, limit: int = 20
) -> DataFrame:
    """Return the most economical qualifying bowler seasons, with powerplay and death economy."""
    qualified_seasons = aggregate_bowling_seasons(book).filter(
        f"balls >= {min_balls:d}"
    )
    report = qualified_seasons.selectExpr(
        "player_name",
        "season",
        "matches",
        "wickets",
        "economy AS overall_economy",
        "pp_economy",
        "death_economy",
        "balls_per_wicket AS bowling_sr",
    )
    sort_order = ["overall_economy", "player_name", asc_nulls_last("season")]
    return normalize_numeric_types(report).orderBy(*sort_order).limit(limit)


def bowling_cards(book: Scorebook) -> DataFrame:
    """Return one bowling card row per current player and season."""
    cards = aggregate_bowling_seasons(book).selectExpr(
        "player_name",
        "season",
        "matches",
        "balls AS balls_bowled",
        "runs AS runs_given",
        "wickets",
        "economy",
        "balls_per_wicket AS strike_rate",
    )
    return normalize_numeric_types(cards)


def player_bowling_card(
    book: Scorebook, pattern: str, season: int | None = None
) -> DataFrame:
    """Return per-season bowling stats for the player ``find_player`` matches to ``pattern``."""
    return get_player_card(book, bowling_cards(book), pattern, season)
