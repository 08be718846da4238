"""Entry points for running the standard reports on a feed directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.registries import latest_player_profiles
from creaseline.plans.reports import (
    batting,
    bowling,
    form,
    matches,
    players,
    teams,
    venues,
    views,
)
from creaseline.plans.reports.dashboard import DashboardExport
from creaseline.plans.scorebook import read_scorebook
from creaseline.session import create_scratch_folder
from creaseline.sources.feeds import Feeds

# Default arguments for the parameterized reports.
DEFAULT_SEASON = 2024
DEFAULT_BATTER = "guest pl_y%"
DEFAULT_BOWLER = "qx t_rval%"


def batting_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs, rates and rank per batter and season."""
    return batting.batting_leaderboard(read_scorebook(spark, data_dir))


def top_batters(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> DataFrame:
    """Return the top 15 run scorers per season."""
    return batting.top_batters(read_scorebook(spark, data_dir), season)


def batting_career_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 run scorers per season, with cumulative career runs."""
    return batting.batting_career_progression(read_scorebook(spark, data_dir))


def player_batting_card(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_BATTER,
    season: int | None = None,
) -> DataFrame:
    """Return per-season batting stats for the first player whose name matches ``pattern``."""
    return batting.player_batting_card(read_scorebook(spark, data_dir), pattern, season)


def current_player_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank batters by runs, excluding players marked as retired in the registry."""
    profiles = latest_player_profiles(Feeds(spark, data_dir).player_updates)
    return batting.current_player_leaderboard(read_scorebook(spark, data_dir), profiles)


def bowling_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wickets, economy and rank per bowler and season."""
    return bowling.bowling_leaderboard(read_scorebook(spark, data_dir))


def top_bowlers(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> DataFrame:
    """Return the top 15 wicket takers per season."""
    return bowling.top_bowlers(read_scorebook(spark, data_dir), season)


def bowling_phase_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most economical qualifying bowler seasons, with powerplay and death economy."""
    return bowling.bowling_phase_economy(read_scorebook(spark, data_dir))


def player_bowling_card(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_BOWLER,
    season: int | None = None,
) -> DataFrame:
    """Return per-season bowling stats for the first player whose name matches ``pattern``."""
    return bowling.player_bowling_card(read_scorebook(spark, data_dir), pattern, season)


def find_player(
    spark: SparkSession, data_dir: str, pattern: str = DEFAULT_BOWLER
) -> DataFrame:
    """Return the player name that ``pattern`` resolves to in the player card reports."""
    return players.find_player(read_scorebook(spark, data_dir), pattern)


def player_scorecard(
    spark: SparkSession,
    data_dir: str,
    pattern: str = DEFAULT_BOWLER,
    season: int | None = None,
) -> DataFrame:
    """Register the SQL table functions and join a player's batting and bowling cards."""
    return views.player_scorecard(read_scorebook(spark, data_dir), pattern, season)


def player_form_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 batters whose mean over their last five matches most exceeds their career mean."""
    return form.player_form_index(read_scorebook(spark, data_dir))


def season_player_form(
    spark: SparkSession, data_dir: str, season: int | None = DEFAULT_SEASON
) -> DataFrame:
    """Return the 20 batters whose mean in a season's last matches most exceeds their season mean."""
    return form.season_player_form(read_scorebook(spark, data_dir), season)


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins and losses per team and season."""
    return teams.team_performance(read_scorebook(spark, data_dir))


def team_standings(
    spark: SparkSession, data_dir: str, season: int | None = DEFAULT_SEASON
) -> DataFrame:
    """Return one season's team standings, ordered by win rate."""
    return teams.team_performance(read_scorebook(spark, data_dir), season)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each ordered pair of teams."""
    return teams.head_to_head(read_scorebook(spark, data_dir))


def venue_pitch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each venue's pitch and compare its first- and second-innings scores."""
    return venues.venue_pitch_report(read_scorebook(spark, data_dir))


def venue_scoring(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> DataFrame:
    """Return the top 15 venues by mean score."""
    return venues.venue_scoring(read_scorebook(spark, data_dir), season)


def toss_impact_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toss winner's win rate for each venue and toss decision with enough matches."""
    return venues.toss_impact_by_venue(read_scorebook(spark, data_dir))


def toss_analysis(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> DataFrame:
    """Return the top 20 (venue, toss decision) pairs by the toss winner's win rate."""
    return venues.toss_analysis(read_scorebook(spark, data_dir), season)


def season_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available seasons, newest first."""
    return matches.season_list(read_scorebook(spark, data_dir))


def match_header(
    spark: SparkSession, data_dir: str, match_id: int | None = None
) -> DataFrame:
    """Return the date, venue, teams, toss and result of one or all matches."""
    return matches.match_header(read_scorebook(spark, data_dir), match_id)


def match_innings_summary(
    spark: SparkSession, data_dir: str, match_id: int | None = None
) -> DataFrame:
    """Return a match's innings, defaulting to the highest match ID that has deliveries."""
    book = read_scorebook(spark, data_dir)
    resolved_match_id = matches.get_max_match_id(book) if match_id is None else match_id
    return matches.match_innings_summary(book, resolved_match_id)


def export_dashboard_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard panels as JSON and return the chart points read from the export."""
    export = DashboardExport(spark, create_scratch_folder(spark, "dashboard"))
    export.write(read_scorebook(spark, data_dir))
    return export.chart_points()
