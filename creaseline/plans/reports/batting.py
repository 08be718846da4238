"""Batting reports.

Balls faced include wides, and each wicket is attributed to the batter on strike, regardless of
who was dismissed. ``innings`` is the number of matches batted in, and ``high_score`` is the
maximum runs scored off a single delivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creaseline.functions.arithmetic import ratio
from creaseline.functions.columns import (
    aliased_columns,
    normalize_numeric_types,
    sum_columns,
)
from creaseline.functions.cricket import strike_rate
from creaseline.operators.joins import null_safe_join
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
    "innings",
    "runs",
    "average",
    "strike_rate",
    "sixes",
    "fours",
)


def batting_seasons(book: Scorebook) -> DataFrame:
    """Aggregate batting totals and rates per current player and season."""
    match_totals = book.match_totals(
        "batter",
        balls="count(*)",
        runs="sum(batsman_runs)",
        wickets="count_if(is_wicket)",
        fours="count_if(is_boundary_four)",
        sixes="count_if(is_boundary_six)",
        high_score="max(batsman_runs)",
    )
    season_stats = match_totals.groupBy(
        *aliased_columns(player_name="batter"), "season"
    ).agg(
        *sum_columns("balls", "runs", "fours", "sixes"),
        *aliased_columns(
            innings="count(*)",
            high_score="max(high_score)",
            average=ratio("sum(runs)", "sum(wickets)"),
            strike_rate=strike_rate("sum(runs)", "sum(balls)"),
        ),
    )
    return book.only_current(season_stats)


def with_career_runs(season_stats: DataFrame) -> DataFrame:
    """Add each batter's cumulative runs by season, with the null season ordered last."""
    running_total_expr = (
        "sum(runs) OVER (PARTITION BY player_name ORDER BY season NULLS LAST)"
    )
    return season_stats.withColumn("career_runs_to_date", expr(running_total_expr))


def batting_leaderboard(book: Scorebook, lazy: bool = False) -> DataFrame:
    """Rank batters by runs within each season.

    Ranking reads the totals twice, so they are checkpointed. Views set ``lazy`` to skip this.
    """
    season_stats = batting_seasons(book).select(*LEADERBOARD_COLUMNS)
    season_stats = season_stats if lazy else materialize_checkpoint(season_stats)
    return normalize_numeric_types(
        with_rank(season_stats, ["season"], "runs", "season_rank")
    )


def top_batters(
    book: Scorebook, season: int | None = None, top: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top batters by runs for one season or for each season, including ties."""
    season_stats = in_season(batting_seasons(book.for_season(season)), season).select(
        *LEADERBOARD_COLUMNS
    )
    leaders = top_n_with_ties(season_stats, ["season"], "runs", top, "season_rank")
    return normalize_numeric_types(leaders).orderBy(*leaderboard_order())


def batting_career_progression(book: Scorebook, top: int = 10) -> DataFrame:
    """Return each season's top run scorers. Career runs include seasons outside the top N."""
    career_stats = with_career_runs(batting_seasons(book))
    leaders = top_n_with_ties(
        career_stats, ["season"], "runs", top, "season_rank"
    ).selectExpr(
        "player_name",
        "season",
        "innings",
        "runs",
        "high_score",
        "fours",
        "sixes",
        "strike_rate",
        "average AS avg_runs",
        "season_rank",
        "career_runs_to_date",
    )
    return normalize_numeric_types(leaders).orderBy(*leaderboard_order())


def batting_cards(book: Scorebook) -> DataFrame:
    """Return one batting card row per current player and season."""
    cards = batting_seasons(book).select(
        "player_name",
        "season",
        "innings",
        *aliased_columns(
            total_runs="runs",
            high_score="high_score",
            avg_per_ball=ratio("runs", "balls"),
        ),
        "fours",
        "sixes",
        "strike_rate",
    )
    return normalize_numeric_types(cards)


def player_batting_card(
    book: Scorebook, pattern: str, season: int | None = None
) -> DataFrame:
    """Return per-season batting stats for the player ``find_player`` matches to ``pattern``."""
    return get_player_card(book, batting_cards(book), pattern, season)


def current_player_leaderboard(book: Scorebook, profiles: DataFrame) -> DataFrame:
    """Rank non-retired batters by runs per season. ``profiles`` must have one row per player."""
    season_stats = null_safe_join(
        batting_seasons(book), profiles, ["player_name"]
    ).filter("retired IS NOT TRUE")
    active_stats = materialize_checkpoint(
        season_stats.select("player_name", "season", "country", "innings", "runs")
    )
    return with_rank(active_stats, ["season"], "runs", "season_rank")
