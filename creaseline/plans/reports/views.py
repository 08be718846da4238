"""Expose the reports to SQL clients as temporary views and table functions.

All are session-scoped and reflect the scorebook at the time they were registered.
"""

from pyspark.sql import DataFrame, SparkSession

from creaseline.plans.reports import batting, bowling, matches, teams
from creaseline.plans.reports.players import find_player
from creaseline.plans.scorebook import Scorebook

# The column summed to produce each view's control total.
CONTROL_COLUMNS = {
    "vw_batting_leaderboard": "runs",
    "vw_bowling_leaderboard": "wickets",
    "vw_team_performance": "wins",
    "vw_head_to_head": "total_matches",
}

PLAYER_FUNCTION_SQL = r"""
    CREATE OR REPLACE TEMPORARY FUNCTION {name}(pattern STRING, in_season BIGINT DEFAULT NULL)
    RETURNS TABLE RETURN
    SELECT * EXCEPT (player_name)
    FROM vw_{name} SEMI JOIN (
        SELECT min(player_name) AS found FROM vw_current_players
        WHERE player_name ILIKE replace(pattern, '\\', '\\\\')
    ) ON player_name = found
    WHERE in_season IS NULL OR season = in_season
"""
# Unlike a pattern, an exact name can be pushed down to the deliveries scan.
NAMED_PLAYER_FUNCTION_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION {name}_of(player STRING, in_season BIGINT DEFAULT NULL)
    RETURNS TABLE RETURN
    SELECT * EXCEPT (player_name) FROM vw_{name}
    WHERE player_name = player AND (in_season IS NULL OR season = in_season)
"""
MATCH_FUNCTION_SQL = """
    CREATE OR REPLACE TEMPORARY FUNCTION {name}(id BIGINT)
    RETURNS TABLE RETURN SELECT * FROM vw_{name} WHERE match_id = id
"""

PLAYER_SCORECARD_SQL = """
    SELECT
        coalesce(batting.season, bowling.season) AS season,
        innings, total_runs, batting.strike_rate, balls_bowled, wickets, economy
    FROM player_batting_card_of(:name, :season) AS batting
    FULL JOIN player_bowling_card_of(:name, :season) AS bowling ON batting.season <=> bowling.season
    ORDER BY season NULLS LAST
"""


def publish_views(book: Scorebook) -> None:
    """Create or replace the four report views."""
    batting.batting_leaderboard(book, lazy=True).createOrReplaceTempView(
        "vw_batting_leaderboard"
    )
    bowling.bowling_leaderboard(book, lazy=True).createOrReplaceTempView(
        "vw_bowling_leaderboard"
    )
    teams.team_performance(book).createOrReplaceTempView("vw_team_performance")
    teams.head_to_head(book).createOrReplaceTempView("vw_head_to_head")


def publish_functions(book: Scorebook) -> None:
    """Create or replace the player and match table functions, e.g. ``FROM match_header(7)``."""
    book.players().filter("is_current").createOrReplaceTempView("vw_current_players")
    player_templates = [PLAYER_FUNCTION_SQL, NAMED_PLAYER_FUNCTION_SQL]
    for name, templates, report in (
        ("player_batting_card", player_templates, batting.batting_cards(book)),
        ("player_bowling_card", player_templates, bowling.bowling_cards(book)),
        ("match_header", [MATCH_FUNCTION_SQL], matches.match_header(book)),
        (
            "match_innings_summary",
            [MATCH_FUNCTION_SQL],
            matches.get_innings_summaries(book),
        ),
    ):
        report.createOrReplaceTempView(f"vw_{name}")
        for template in templates:
            report.sparkSession.sql(template.format(name=name))


def player_scorecard(
    book: Scorebook, pattern: str, season: int | None = None
) -> DataFrame:
    """Register the table functions and join a player's batting and bowling cards on season."""
    publish_functions(book)
    player_df = find_player(book, pattern)
    (name,) = player_df.first() or [None]
    return player_df.sparkSession.sql(
        PLAYER_SCORECARD_SQL, {"name": name, "season": season}
    )


def compute_view_totals(spark: SparkSession) -> DataFrame:
    """Query each published view by name for its row count and control total."""
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{view}' AS view_name, count(*) AS row_count, "
            f"coalesce(sum({column}), 0) AS total FROM {view}"
            for view, column in CONTROL_COLUMNS.items()
        )
    )
