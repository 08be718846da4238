"""League tables, rivalries and awards."""

from pyspark.sql import DataFrame

from creaseline.functions.columns import aliased_columns, sum_columns
from creaseline.functions.cricket import (
    BALLS_PER_INNINGS,
    BALLS_PER_OVER,
    WICKETS_PER_INNINGS,
)
from creaseline.operators.ranking import with_rank
from creaseline.plans.staging import explode_teams
from creaseline.session import materialize_checkpoint

POINTS_FOR_WIN = 2
POINTS_FOR_NO_RESULT = 1

# A valid fixture has two distinct teams, and the winner is one of them or null (no result).
IS_VALID_FIXTURE = "team1 != team2 AND (winner IS NULL OR winner IN (team1, team2))"


def league_table(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Compute each team's points and net run rate (the tiebreaker) per season.

    Net run rate includes only the two regular innings of decided matches. A team that is bowled
    out is treated as having faced its full twenty overs.
    """
    is_all_out = f"count_if(is_wicket) >= {WICKETS_PER_INNINGS}"
    innings = (
        balls.filter("inning IN (1, 2)")
        .groupBy("match_id", "inning", "batting_team")
        .agg(
            *aliased_columns(
                runs="sum(total_runs)",
                balls=f"if({is_all_out}, {BALLS_PER_INNINGS}, count_if(is_legal))",
            )
        )
    )
    team_exprs = {"for": "team_name", "against": "if(team_name = team1, team2, team1)"}
    run_rate_aggs = {
        f"{measure}_{side}": f"sum(if(winner IS NOT NULL AND batting_team = {team_expr}, {measure}, 0))"
        for side, team_expr in team_exprs.items()
        for measure in ("runs", "balls")
    }
    season_totals = (
        explode_teams(
            matches.filter(IS_VALID_FIXTURE).join(innings, "match_id", "left")
        )
        .groupBy("match_id", "team_name", "season", "winner")
        .agg(*aliased_columns(**run_rate_aggs))
        .groupBy("team_name", "season")
        .agg(
            *aliased_columns(
                played="count(*)",
                won="count_if(winner = team_name)",
                lost="count_if(winner != team_name)",
                no_result="count_if(winner IS NULL)",
            ),
            *sum_columns(*run_rate_aggs),
        )
    )
    net_runs_per_ball = (
        "try_divide(runs_for, balls_for) - try_divide(runs_against, balls_against)"
    )
    return season_totals.selectExpr(
        "*",
        f"{POINTS_FOR_WIN} * won + {POINTS_FOR_NO_RESULT} * no_result AS points",
        f"{BALLS_PER_OVER} * ({net_runs_per_ball}) AS net_run_rate",
    )


def team_rivalries(matches: DataFrame) -> DataFrame:
    """Compute the head-to-head record and latest winner for each unordered pair of teams."""
    team_pairs = matches.filter(IS_VALID_FIXTURE).selectExpr(
        "*", "least(team1, team2) AS team_a", "greatest(team1, team2) AS team_b"
    )
    has_winner_and_date = "winner IS NOT NULL AND match_date IS NOT NULL"
    return team_pairs.groupBy("team_a", "team_b").agg(
        *aliased_columns(
            matches="count(*)",
            team_a_wins="count_if(winner = team_a)",
            team_b_wins="count_if(winner = team_b)",
            no_result="count_if(winner IS NULL)",
            first_met="min(match_date)",
            last_met="max(match_date)",
            last_winner=f"max_by(winner, (match_date, match_id)) FILTER (WHERE {has_winner_and_date})",
        )
    )


def award_leaderboard(matches: DataFrame) -> DataFrame:
    """Rank players by player-of-the-match awards in each season."""
    matches_with_award = matches.filter("player_of_match IS NOT NULL")
    by_player_season = matches_with_award.groupBy(
        *aliased_columns(player_name="player_of_match"), "season"
    )
    award_counts = materialize_checkpoint(
        by_player_season.agg(*aliased_columns(awards="count(*)"))
    )
    return with_rank(award_counts, ["season"], "awards", "season_rank")
