"""Team results over time. Input matches must have two distinct teams, one of which is the winner."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag

from creaseline.functions.arithmetic import percentage
from creaseline.functions.columns import aliased_columns, normalize_numeric_types
from creaseline.operators.joins import null_safe_join, versions_as_of
from creaseline.operators.running import with_running_totals
from creaseline.plans.registries import daily_profiles
from creaseline.plans.staging import explode_teams


def team_results(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per ``team_name`` with a ``won`` flag."""
    return explode_teams(matches).withColumn("won", expr("winner = team_name"))


def _record(results: DataFrame, *group_keys: str) -> DataFrame:
    return results.groupBy("team_name", *group_keys).agg(
        *aliased_columns(
            matches_played="count(*)",
            wins="count_if(won)",
            win_pct=percentage("count_if(won)", "count(*)"),
        )
    )


def team_season_trend(matches: DataFrame) -> DataFrame:
    """Compute each team's season win rate, change from its last season played and cumulative rate."""
    season_window = Window.partitionBy("team_name").orderBy("season")
    season_stats = _record(
        team_results(matches.filter("season IS NOT NULL")), "season"
    ).withColumns(
        {
            "previous_season": lag("season").over(season_window),
            "win_pct_change": col("win_pct") - lag("win_pct").over(season_window),
            "all_wins": F.sum("wins").over(season_window),
            "all_matches": F.sum("matches_played").over(season_window),
        }
    )
    trend = season_stats.withColumn(
        "win_pct_to_date", percentage("all_wins", "all_matches")
    )
    return normalize_numeric_types(trend.drop("all_wins", "all_matches"))


def team_result_streaks(matches: DataFrame) -> DataFrame:
    """Find each team's winning and losing streaks, numbered chronologically."""
    results = team_results(matches.filter("match_date IS NOT NULL"))
    running_totals = with_running_totals(
        results.select("team_name", "match_date", "match_id", "won"),
        ["team_name"],
        ["match_date", "match_id"],
        played="1",
        wins="INT(won)",
    )
    # Gaps and islands: wins in the same streak share a count of prior losses, and vice versa.
    streak_key = expr("if(won, played - wins, wins) AS others_before")
    streaks = running_totals.groupBy("team_name", "won", streak_key).agg(
        *aliased_columns(
            played="max(played)",
            matches="count(*)",
            first_date="min(match_date)",
            last_date="max(match_date)",
        )
    )
    numbered_streaks = with_running_totals(
        streaks, ["team_name"], ["played"], streak_no="1"
    )
    match_counts = results.groupBy("team_name").agg(
        *aliased_columns(all_played="count(*)")
    )
    return null_safe_join(numbered_streaks, match_counts, ["team_name"]).selectExpr(
        "team_name",
        "streak_no",
        "if(won, 'won', 'lost') AS outcome",
        "matches",
        "first_date",
        "last_date",
        "played = all_played AS is_ongoing",
    )


def home_advantage(matches: DataFrame, team_updates: DataFrame) -> DataFrame:
    """Compute each team's home and away record, using its home ground as of the match date."""
    results = team_results(matches.filter("match_date IS NOT NULL"))
    grounds = daily_profiles(team_updates, "team_name")
    grounds = grounds.select("team_name", "valid_from", "home_ground")
    grounds_as_of = versions_as_of(
        results, grounds, "team_name", "match_date", "valid_from"
    )
    setting_expr = """
        CASE WHEN home_ground = venue_name THEN 'home'
        WHEN home_ground != venue_name THEN 'elsewhere' ELSE 'unknown' END
    """
    results_with_ground = null_safe_join(
        results, grounds_as_of, ["team_name", "match_date"]
    )
    return normalize_numeric_types(
        _record(
            results_with_ground.withColumn("setting", expr(setting_expr)), "setting"
        )
    )
