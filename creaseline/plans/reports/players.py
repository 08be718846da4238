"""Player name lookup and shared helpers for the batting and bowling reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, desc_nulls_first

from creaseline.plans.scorebook import Scorebook, in_season

LEADERBOARD_SIZE = 15


def leaderboard_order() -> list[Column]:
    """Return sort keys for season descending (nulls first), then rank and player name."""
    return [desc_nulls_first("season"), asc("season_rank"), asc("player_name")]


def find_player(book: Scorebook, pattern: str) -> DataFrame:
    """Return the first current ``player_name`` in sort order that matches ``pattern``, if any.

    Matching is case-insensitive and covers the full name. The only special characters are
    ``%`` (any text) and ``_`` (one character).
    """
    # A plain filter would be pushed down and evaluated per delivery instead of per distinct name.
    current_players = book.players().filter("is_current")
    candidates = current_players.withColumn(
        "fits", col("player_name").ilike(pattern.replace("\\", "\\\\"))
    )
    return (
        candidates.orderBy(desc("fits"), "player_name")
        .limit(1)
        .filter("fits")
        .select("player_name")
    )


def get_player_card(
    book: Scorebook, cards: DataFrame, pattern: str, season: int | None
) -> DataFrame:
    """Filter ``cards`` to the player matching ``pattern``, oldest season first.

    The name is collected first so it can be pushed down as a literal to skip row groups.
    """
    player = find_player(book, pattern).first()
    player_card = cards.filter(
        col("player_name") == (player.player_name if player else None)
    )
    return (
        in_season(player_card, season)
        .drop("player_name")
        .orderBy(asc_nulls_last("season"))
    )
