"""Match summary and season list reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first

from creaseline.functions.columns import normalize_numeric_types
from creaseline.plans.scorebook import Scorebook


def season_list(book: Scorebook) -> DataFrame:
    """Return the distinct match seasons in descending order, nulls first."""
    return (
        book.matches().select("season").distinct().orderBy(desc_nulls_first("season"))
    )


def match_header(book: Scorebook, match_id: int | None = None) -> DataFrame:
    """Return the teams, venue and result of one or all matches, dropping incomplete records."""
    matches = book.match_details()
    if match_id is not None:
        matches = matches.filter(f"match_id = {match_id:d}")
    required_cols = [
        "match_date",
        "venue_name",
        "team1",
        "team2",
        "toss_winner",
        "winner",
    ]
    return matches.dropna(subset=required_cols).selectExpr(
        "match_id",
        "match_date AS full_date",
        "season",
        "venue_name",
        "city",
        "team1 AS team_1",
        "team2 AS team_2",
        "toss_winner",
        "toss_decision",
        "winner",
        "win_by_runs",
        "win_by_wickets",
        "player_of_match",
    )


def get_innings_summaries(book: Scorebook) -> DataFrame:
    """Return a summary row for each innings with a non-null batting team."""
    summaries = (
        book.innings()
        .filter("batting_team IS NOT NULL")
        .select(
            "match_id",
            "inning",
            "batting_team",
            "total_runs",
            "total_wickets",
            "total_overs",
            "run_rate",
            "powerplay_runs",
            "middle_runs",
            "death_runs",
        )
    )
    return normalize_numeric_types(summaries)


def match_innings_summary(book: Scorebook, match_id: int | None) -> DataFrame:
    """Return a match's innings in order, or no rows if ``match_id`` is unknown or None."""
    summaries = get_innings_summaries(book).filter(col("match_id") == match_id)
    return summaries.orderBy("inning", "batting_team")


def get_max_match_id(book: Scorebook) -> int | None:
    """Return the highest ID among matches that have deliveries."""
    return book.match_totals(balls="count(*)").agg(F.max("match_id")).first()[0]
