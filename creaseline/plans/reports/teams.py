"""Team reports. Names are matched exactly, so a renamed team is treated as a separate team."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, desc_nulls_first

from creaseline.functions.arithmetic import percentage
from creaseline.functions.columns import aliased_columns, normalize_numeric_types
from creaseline.plans.scorebook import Scorebook, in_season
from creaseline.plans.staging import explode_teams


def get_decided_matches(book: Scorebook) -> DataFrame:
    """Return the matches won by a known team."""
    return book.matches().filter("winner IS NOT NULL")


def standings_order() -> list[Column]:
    """Return sort keys for the newest season first, then highest win rate, then team name."""
    return [desc_nulls_first("season"), desc("win_pct"), asc("team_name")]


def team_performance(book: Scorebook, season: int | None = None) -> DataFrame:
    """Aggregate each team's wins and losses in decided matches, for one season or for each."""
    team_matches = explode_teams(in_season(get_decided_matches(book), season))
    standings = team_matches.groupBy("team_name", "season").agg(
        *aliased_columns(
            matches_played="count(*)",
            wins="count_if(winner = team_name)",
            losses="count_if(winner != team_name)",
            win_pct=percentage("count_if(winner = team_name)", "count(*)"),
        )
    )
    return normalize_numeric_types(standings).orderBy(*standings_order())


def head_to_head(book: Scorebook) -> DataFrame:
    """Aggregate all-time results per (team1, team2) pair. Reversed pairs are counted separately."""
    matches = book.matches().filter("team1 IS NOT NULL AND team2 IS NOT NULL")
    return matches.groupBy(*aliased_columns(team_a="team1", team_b="team2")).agg(
        *aliased_columns(
            total_matches="count(*)",
            team_a_wins="count_if(winner = team1)",
            team_b_wins="count_if(winner = team2)",
            no_result="count_if(winner IS NULL)",
        )
    )
