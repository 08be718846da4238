"""Entry points that run the analyses on a feed directory."""

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.analysis import (
    careers,
    course,
    matchups,
    results,
    scorecards,
    standings,
)
from creaseline.plans.scorebook import read_scorebook
from creaseline.plans.staging import contested_matches, first_match_rows, latest_balls
from creaseline.sources.feeds import Feeds


def batting_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting scorecard for each innings: position, runs and dismissal per batter."""
    return scorecards.batting_scorecards(
        latest_balls(Feeds(spark, data_dir).deliveries)
    )


def bowling_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling figures for each innings: balls, maidens, runs and wickets."""
    return scorecards.bowling_figures(latest_balls(Feeds(spark, data_dir).deliveries))


def hat_tricks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every streak of three or more consecutive wickets by a bowler."""
    return scorecards.hat_tricks(latest_balls(Feeds(spark, data_dir).deliveries))


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every batting partnership with the innings score when it ended."""
    return scorecards.partnerships(latest_balls(Feeds(spark, data_dir).deliveries))


def over_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals for every innings after each over."""
    return course.over_progression(latest_balls(Feeds(spark, data_dir).deliveries))


def expected_runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a par-score lookup table of expected remaining runs by over and wickets lost."""
    return course.expected_runs_table(latest_balls(Feeds(spark, data_dir).deliveries))


def bat_first_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win rate of the team batting first at each venue."""
    feeds = Feeds(spark, data_dir)
    matches = first_match_rows(feeds.matches)
    return course.bat_first_advantage(matches, latest_balls(feeds.deliveries))


def career_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of career batting and bowling statistics per player."""
    return careers.career_records(read_scorebook(spark, data_dir))


def rolling_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's five-match rolling average and career average after every match."""
    return careers.rolling_player_form(read_scorebook(spark, data_dir))


def career_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ball on which each batter reached each multiple of 500 career runs."""
    feeds = Feeds(spark, data_dir)
    matches = first_match_rows(feeds.matches)
    return careers.career_milestones(matches, latest_balls(feeds.deliveries))


def fielding_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's fielders by the dismissals credited to them."""
    return careers.fielding_leaderboard(read_scorebook(spark, data_dir))


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head statistics for every batter-bowler pair in the data."""
    return matchups.batter_bowler_matchups(read_scorebook(spark, data_dir))


def style_matchups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring by batting style, bowling style and phase."""
    updates = Feeds(spark, data_dir).player_updates
    return matchups.style_matchups_as_of(read_scorebook(spark, data_dir), updates)


def scoring_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring by season, venue and phase with all subtotals, for use in BI tools."""
    return matchups.scoring_cube(read_scorebook(spark, data_dir))


def team_season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season-over-season win rate trend."""
    return results.team_season_trend(contested_matches(Feeds(spark, data_dir).matches))


def team_result_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's winning and losing streaks."""
    return results.team_result_streaks(
        contested_matches(Feeds(spark, data_dir).matches)
    )


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away win rates."""
    feeds = Feeds(spark, data_dir)
    return results.home_advantage(contested_matches(feeds.matches), feeds.team_updates)


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points and net run rate per season."""
    feeds = Feeds(spark, data_dir)
    return standings.league_table(
        first_match_rows(feeds.matches), latest_balls(feeds.deliveries)
    )


def team_rivalries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one head-to-head record per pair of teams, combining home and away matches."""
    return standings.team_rivalries(first_match_rows(Feeds(spark, data_dir).matches))


def award_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by player-of-the-match awards in each season."""
    return standings.award_leaderboard(first_match_rows(Feeds(spark, data_dir).matches))
