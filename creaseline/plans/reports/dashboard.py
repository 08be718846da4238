"""Export the dashboard's six panels as JSON files for a static page to fetch.

A single query plan per panel covers every season filter: each input row is exploded into one
row for "all seasons" and one for its own season, and the filter becomes an extra grouping key.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, row_number
from pyspark.sql.types import StructType

from creaseline.operators.running import with_running_totals
from creaseline.plans.reports import batting, bowling, form, players, teams, venues
from creaseline.plans.scorebook import Scorebook
from creaseline.session import run_concurrently
from creaseline.sources.tables import StoredTable

FILTER_COLUMNS = ("season_filter",)
ALL_SEASONS = "all"


@dataclass(frozen=True)
class Panel:
    """A panel definition: its query across all season filters, sort order and chart columns."""

    name: str
    rows: Callable[[Scorebook], DataFrame]
    order: Callable[[], list[Column]]
    label: str
    value: str
    limit: int | None = None


def expand_season_filters(df: DataFrame) -> DataFrame:
    """Explode each row by ``season_filter``: all seasons, plus its own season if not null."""
    explode_expr = (
        f"explode(array_compact(array('{ALL_SEASONS}', CAST(season AS STRING))))"
    )
    return df.withColumn("season_filter", expr(explode_expr))


def _build_batting_panel(book: Scorebook) -> DataFrame:
    return expand_season_filters(batting.top_batters(book))


def _build_bowling_panel(book: Scorebook) -> DataFrame:
    return expand_season_filters(bowling.top_bowlers(book))


def _build_team_panel(book: Scorebook) -> DataFrame:
    return expand_season_filters(teams.team_performance(book))


def _build_venue_panel(book: Scorebook) -> DataFrame:
    return venues.scoring_by_venue(
        book, expand_season_filters(book.innings()), FILTER_COLUMNS
    )


def _build_form_panel(book: Scorebook) -> DataFrame:
    return form.compute_qualified_form(
        book, expand_season_filters(form.batter_scores(book)), FILTER_COLUMNS
    )


def _build_toss_panel(book: Scorebook) -> DataFrame:
    return venues.toss_outcomes(
        expand_season_filters(teams.get_decided_matches(book)), FILTER_COLUMNS
    )


PANELS = (
    Panel(
        "top_batters",
        _build_batting_panel,
        players.leaderboard_order,
        "player_name",
        "runs",
    ),
    Panel(
        "top_bowlers",
        _build_bowling_panel,
        players.leaderboard_order,
        "player_name",
        "wickets",
    ),
    Panel(
        "team_standings",
        _build_team_panel,
        teams.standings_order,
        "team_name",
        "win_pct",
    ),
    Panel(
        "venue_scoring",
        _build_venue_panel,
        venues.scoring_order,
        "venue_name",
        "avg_score",
        venues.SCORING_ROW_LIMIT,
    ),
    Panel(
        "season_player_form",
        _build_form_panel,
        form.form_order,
        "player_name",
        "form_delta",
        form.FORM_ROW_LIMIT,
    ),
    Panel(
        "toss_analysis",
        _build_toss_panel,
        venues.toss_order,
        "venue_name",
        "win_pct",
        venues.TOSS_ROW_LIMIT,
    ),
)


class DashboardExport:
    """A JSON Lines export with one record per panel row, including its sort ``position``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def write(self, book: Scorebook) -> None:
        """Export all panels concurrently. Each replaces its previous export once fully written."""
        run_concurrently(
            self._spark, *(partial(self._write, book, panel) for panel in PANELS)
        )

    def folder(self, panel_name: str, season: int | None = None) -> str:
        """Return the partition path in a panel's latest commit, for one season or all seasons."""
        table = self._table(panel_name, "position BIGINT")
        partition_value = ALL_SEASONS if season is None else season
        return f"{table.folder_of(table.commits()[-1].number)}/season_filter={partition_value}"

    def chart_points(self) -> DataFrame:
        """Read each panel's exported chart data. A null ``season_filter`` means all seasons."""
        return reduce(DataFrame.union, map(self._chart_points, PANELS))

    def _table(self, panel_name: str, schema: str | StructType) -> StoredTable:
        return StoredTable(
            self._spark, f"{self._root}/{panel_name}", schema, FILTER_COLUMNS, "json"
        )

    def _write(self, book: Scorebook, panel: Panel) -> None:
        panel_df = panel.rows(book)
        if panel.limit is None:
            ranked_df = with_running_totals(
                panel_df, FILTER_COLUMNS, panel.order(), position="1"
            )
        else:
            position = row_number().over(
                Window.partitionBy(*FILTER_COLUMNS).orderBy(*panel.order())
            )
            ranked_df = panel_df.withColumn("position", position).filter(
                f"position <= {panel.limit}"
            )
        sorted_df = ranked_df.sortWithinPartitions(*FILTER_COLUMNS, "position")
        self._table(panel.name, ranked_df.schema).replace(sorted_df)

    def _chart_points(self, panel: Panel) -> DataFrame:
        chart_schema = f"{panel.label} STRING, {panel.value} DOUBLE"
        return (
            self._table(
                panel.name, f"season_filter STRING, position BIGINT, {chart_schema}"
            )
            .read()
            .selectExpr(
                f"'{panel.name}' AS panel",
                f"CAST(nullif(season_filter, '{ALL_SEASONS}') AS BIGINT) AS season_filter",
                "position",
                f"{panel.label} AS label",
                f"{panel.value} AS chart_value",
            )
        )
