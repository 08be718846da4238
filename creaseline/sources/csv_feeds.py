"""Match and delivery CSV layouts, and readers that parse them into typed, validated rows."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from creaseline.functions.columns import aliased_columns
from creaseline.functions.parsing import ISO_DATE_FORMATS, parse_date, parse_season_year
from creaseline.sources.csv_files import (
    LINEAGE_COLUMNS,
    CsvFiles,
    IntegerColumn,
    TextColumn,
)

log = logging.getLogger(__name__)

MATCH_LAYOUT = (
    IntegerColumn("id", "match_id", needed=True),
    TextColumn("season"),
    TextColumn("date", needed=True),
    TextColumn("venue", needed=True),
    TextColumn("city", needed=True),
    TextColumn("team1", needed=True),
    TextColumn("team2", needed=True),
    TextColumn("toss_winner"),
    TextColumn("toss_decision"),
    TextColumn("winner"),
    IntegerColumn("win_by_runs"),
    IntegerColumn("win_by_wickets"),
    TextColumn("player_of_match"),
)

BALL_COLUMNS = (
    IntegerColumn("match_id", "id", needed=True),
    IntegerColumn("inning", if_absent=1),
    IntegerColumn("over", if_absent=0),
    IntegerColumn("ball", if_absent=1),
    TextColumn("batting_team"),
    TextColumn("bowling_team"),
    TextColumn("batter", "batsman", needed=True),
    TextColumn("non_striker", needed=True),
    TextColumn("bowler", needed=True),
    IntegerColumn("batsman_runs", "batter_runs", if_absent=0, if_missing=0),
    IntegerColumn("extra_runs", "extras", if_absent=0, if_missing=0),
    IntegerColumn("total_runs", if_absent=0, if_missing=0),
    IntegerColumn("is_wicket"),
    TextColumn("dismissal_kind"),
    TextColumn("player_dismissed"),
    TextColumn("fielder"),
)
# An extra counts under either column name, so both are read; the alias is not just a fallback.
EXTRAS = {
    "is_wide": IntegerColumn("wides", "wide_runs"),
    "is_no_ball": IntegerColumn("noballs", "noball_runs"),
    "is_bye": IntegerColumn("byes", "bye_runs"),
    "is_leg_bye": IntegerColumn("legbyes", "legbye_runs"),
}
DELIVERY_LAYOUT = (*BALL_COLUMNS, *EXTRAS.values())

# A numeric file name prefix is assumed to give the arrival order.
FILE_NO_SQL = "try_cast(regexp_substr(substring_index(file_path, '/', -1), '^-?[0-9]+') AS BIGINT)"

REJECT_REASON_SQL = """
    CASE
        WHEN match_id IS NULL OR inning IS NULL OR over_num IS NULL OR ball_num IS NULL
            THEN 'position'
        WHEN batter IS NULL OR bowler IS NULL THEN 'player'
        WHEN batsman_runs IS NULL OR extra_runs IS NULL OR total_runs IS NULL THEN 'runs'
    END
"""


def read_matches(
    files: CsvFiles, date_formats: Sequence[str] = ISO_DATE_FORMATS
) -> DataFrame:
    """Parse match CSVs into typed rows with lineage. Rows without a valid ID are ``rejected``."""
    _warn_missing_columns(files, MATCH_LAYOUT)
    return files.read(MATCH_LAYOUT).select(
        *aliased_columns(
            file_no=FILE_NO_SQL,
            match_id="id",
            season=parse_season_year("season"),
            match_date=parse_date("date", date_formats),
        ),
        "venue",
        "city",
        "team1",
        "team2",
        "toss_winner",
        "toss_decision",
        "winner",
        *aliased_columns(
            win_by_runs="coalesce(win_by_runs, 0)",
            win_by_wickets="coalesce(win_by_wickets, 0)",
            player_of_match="player_of_match",
            rejected="id IS NULL",
        ),
        *LINEAGE_COLUMNS,
    )


def read_deliveries(files: CsvFiles) -> DataFrame:
    """Parse delivery CSVs into typed rows with lineage. Invalid rows get a ``reject_reason``.

    Missing runs default to 0. Unparseable runs reject the row, as a default would corrupt the score.
    """
    _warn_missing_columns(files, DELIVERY_LAYOUT)
    extras_columns = [
        IntegerColumn(name) for name in _get_header_names(EXTRAS.values())
    ]
    flag_exprs = {
        flag: f"({column.name} != 0 OR {column.alias} != 0) IS TRUE"
        for flag, column in EXTRAS.items()
    }
    deliveries = files.read([*BALL_COLUMNS, *extras_columns]).select(
        *aliased_columns(file_no=FILE_NO_SQL),
        "match_id",
        "inning",
        *aliased_columns(over_num="`over`", ball_num="ball"),
        "batting_team",
        "bowling_team",
        "batter",
        "non_striker",
        "bowler",
        "batsman_runs",
        "extra_runs",
        "total_runs",
        *aliased_columns(
            **flag_exprs,
            is_wicket="(is_wicket != 0 OR player_dismissed IS NOT NULL) IS TRUE",
        ),
        "dismissal_kind",
        "player_dismissed",
        "fielder",
        *LINEAGE_COLUMNS,
    )
    return deliveries.withColumn("reject_reason", expr(REJECT_REASON_SQL))


def validate_headers(headers: DataFrame, layout: Sequence[TextColumn]) -> DataFrame:
    """Validate each ``header`` array, returning a ``column_name`` and ``finding`` per mismatch.

    An absent column is reported as ``missing`` if required and ``defaulted`` otherwise. An
    unexpected column is reported as ``ignored``.
    """
    absent_columns_sql = ", ".join(
        f"CASE WHEN NOT arrays_overlap(header, {_string_array_sql(column.spellings)}) "
        f"THEN named_struct('column_name', '{column.name}', "
        f"'finding', '{'missing' if column.needed else 'defaulted'}') END"
        for column in layout
    )
    ignored_columns_sql = (
        f"transform(array_except(header, {_string_array_sql(_get_header_names(layout))}), "
        "name -> named_struct('column_name', name, 'finding', 'ignored'))"
    )
    return headers.selectExpr(
        "* EXCEPT (header)",
        f"inline(array_compact(array({absent_columns_sql})) || {ignored_columns_sql})",
    )


def _warn_missing_columns(files: CsvFiles, layout: Sequence[TextColumn]) -> None:
    """Log one warning per expected column that is absent from at least one file."""
    absent_columns = validate_headers(files.headers(), layout).filter(
        "finding != 'ignored'"
    )
    summary = absent_columns.groupBy("column_name", "finding").agg(
        count("*"), F.min("file_path")
    )
    for column, finding, file_count, example_path in sorted(summary.collect()):
        log.warning(
            "Column %s is %s in %d file(s), such as %s",
            column,
            finding,
            file_count,
            example_path,
        )


def _get_header_names(columns: Iterable[TextColumn]) -> list[str]:
    return [name for column in columns for name in column.spellings]


def _string_array_sql(values: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, values))})"
