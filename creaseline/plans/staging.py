"""Clean and standardize the raw feeds for downstream jobs.

Deliveries are counted in two ways. The warehouse and its reports use every *valid* entry as
received, including duplicates. Jobs that depend on the sequence of play use the *latest* entry
for each ball, so that a correction supersedes the original entry.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from creaseline.functions.columns import aliased_columns
from creaseline.functions.cricket import phase
from creaseline.functions.parsing import parse_season_year
from creaseline.operators.partitioning import colocate_unless_skewed
from creaseline.operators.ranking import first_n_per_key
from creaseline.operators.reshape import distinct_values

POSITION_COLUMNS = ("match_id", "inning", "over_num", "ball_num")
PLAYER_ROLES = ("batter", "bowler", "non_striker")
HAS_POSITION = " AND ".join(f"{column} IS NOT NULL" for column in POSITION_COLUMNS)
IS_COMPLETE = f"{HAS_POSITION} AND batter != '' AND bowler != ''"
FLAG_COLUMNS = {
    "wides": "is_wide",
    "noballs": "is_no_ball",
    "byes": "is_bye",
    "legbyes": "is_leg_bye",
    "is_wicket": "is_wicket",
}

# Skew threshold. A match has about 250 entries; far more means a placeholder ID or a looping feed.
CROWDED_MATCH_ROWS = 10_000


def blanks_to_null(rows: DataFrame, never_blank: Collection[str] = ()) -> DataFrame:
    """Replace empty strings with null. Skip ``never_blank`` columns to preserve filter pushdown."""
    string_columns = {
        name for name, dtype in rows.dtypes if dtype == "string"
    }.difference(never_blank)
    return rows.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if name in string_columns else name
            for name in rows.columns
        )
    )


def stage_matches(raw_matches: DataFrame) -> DataFrame:
    """Stage all match rows: parse the season year, null out blanks and default margins to 0."""
    return blanks_to_null(raw_matches).select(
        "row_no",
        "match_id",
        "match_date",
        *aliased_columns(season=parse_season_year("season"), venue_name="venue"),
        "city",
        "team1",
        "team2",
        "toss_winner",
        "toss_decision",
        "winner",
        *aliased_columns(
            win_by_runs="coalesce(win_by_runs, 0)",
            win_by_wickets="coalesce(win_by_wickets, 0)",
        ),
        "player_of_match",
        "load_date",
    )


def stage_deliveries(
    raw_deliveries: DataFrame,
    never_blank: Collection[str] = (),
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Stage all entries: null out blanks, default runs to 0 and derive the flags and phase.

    Some scorers never populate ``is_wicket``, so a non-null ``player_dismissed`` also counts as a
    wicket. ``total_runs`` is kept as entered, even if it differs from the sum of its components.
    Columns outside the feed schema are dropped unless listed in ``passthrough_columns``.
    """
    return blanks_to_null(raw_deliveries, never_blank).select(
        "entry_no",
        *POSITION_COLUMNS,
        "batting_team",
        "bowling_team",
        "batter",
        "non_striker",
        "bowler",
        *aliased_columns(
            batsman_runs="coalesce(batsman_runs, 0)",
            extra_runs="coalesce(extra_runs, 0)",
            total_runs="coalesce(total_runs, 0)",
            bye_runs="coalesce(byes, 0) + coalesce(legbyes, 0)",
            is_wide="coalesce(wides, 0) != 0",
            is_no_ball="coalesce(noballs, 0) != 0",
            is_bye="coalesce(byes, 0) != 0",
            is_leg_bye="coalesce(legbyes, 0) != 0",
            is_legal="coalesce(wides, 0) = 0 AND coalesce(noballs, 0) = 0",
            is_boundary_four="batsman_runs <=> 4",
            is_boundary_six="batsman_runs <=> 6",
            is_wicket="coalesce(is_wicket, 0) != 0 OR player_dismissed IS NOT NULL",
            phase=phase("over_num"),
        ),
        "dismissal_kind",
        "player_dismissed",
        "fielder",
        "bowled_at",
        "load_date",
        *passthrough_columns,
    )


def flags_to_raw_columns() -> dict[str, Column]:
    """Map the boolean flags back to raw feed columns, so that restaging yields the same flags."""
    return {column: col(flag).cast("bigint") for column, flag in FLAG_COLUMNS.items()}


def stage_complete_deliveries(raw_deliveries: DataFrame) -> DataFrame:
    """Stage the entries that have a position, a batter and a bowler, keeping duplicates."""
    return stage_deliveries(
        raw_deliveries.filter(IS_COMPLETE), never_blank=("batter", "bowler")
    )


def first_match_rows(raw_matches: DataFrame) -> DataFrame:
    """Return the earliest staged row for each match ID. Names are not normalized."""
    matches_with_id = stage_matches(raw_matches).filter("match_id IS NOT NULL")
    return first_n_per_key(matches_with_id, ["match_id"], ["row_no"])


def contested_matches(raw_matches: DataFrame) -> DataFrame:
    """Return the matches between two distinct teams where one of them is the winner."""
    return first_match_rows(raw_matches).filter(
        "team1 != team2 AND winner IN (team1, team2)"
    )


def explode_teams(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per distinct, non-null ``team_name``."""
    teams = expr("explode(array_distinct(array(team1, team2)))")
    return matches.withColumn("team_name", teams).filter("team_name IS NOT NULL")


def repartition_by_match(entries: DataFrame) -> DataFrame:
    """Repartition by ``match_id``, unless it is skewed, so that later steps share one shuffle."""
    return colocate_unless_skewed(entries, "match_id", CROWDED_MATCH_ROWS)


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by ball position, keeping the latest entry unchanged."""
    return first_n_per_key(
        repartition_by_match(entries).filter(HAS_POSITION),
        POSITION_COLUMNS,
        [desc("entry_no")],
    )


def latest_balls(raw_deliveries: DataFrame) -> DataFrame:
    """Return the latest staged entry for each ball position."""
    return get_latest_entries(stage_deliveries(raw_deliveries))


def extract_team_names(raw_matches: DataFrame) -> DataFrame:
    """Return the distinct, non-empty team names from ``team1`` and ``team2``."""
    return distinct_values(raw_matches, ["team1", "team2"], "team_name").filter(
        "team_name != ''"
    )


def extract_player_names(raw_deliveries: DataFrame) -> DataFrame:
    """Return the distinct, non-empty names of batters, bowlers and non-strikers."""
    return distinct_values(raw_deliveries, PLAYER_ROLES, "player_name").filter(
        "player_name != ''"
    )


def extract_venue_city_pairs(raw_matches: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``venue_name`` and ``city``. The city may be null."""
    named_venues = raw_matches.filter("venue != ''")
    return named_venues.selectExpr(
        "venue AS venue_name", "nullif(city, '') AS city"
    ).distinct()


def deduplicate_venues(venues: DataFrame) -> DataFrame:
    """Keep the minimum city per venue name, since matches reference venues by name only."""
    return venues.groupBy("venue_name").agg(*aliased_columns(city="min(city)"))
