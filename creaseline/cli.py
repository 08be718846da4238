"""Load, maintain and query a ball-by-ball cricket warehouse."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from creaseline.catalog import all_queries
from creaseline.functions.parsing import ISO_DATE_FORMATS
from creaseline.plans.reports import (
    batting,
    bowling,
    form,
    matches,
    teams,
    venues,
    views,
)
from creaseline.plans.reports.dashboard import PANELS, DashboardExport
from creaseline.plans.warehouse import amendments, audit, export, load, merges, rollup
from creaseline.plans.warehouse.star import Warehouse
from creaseline.session import build_session
from creaseline.sources.database import Database
from creaseline.sources.feeds import DELIVERIES_SCHEMA, Feeds
from creaseline.streaming.ingest import FactIngest

REPORTS = {
    report.__name__: report
    for report in (
        batting.batting_leaderboard,
        batting.top_batters,
        batting.batting_career_progression,
        batting.player_batting_card,
        bowling.bowling_leaderboard,
        bowling.top_bowlers,
        bowling.bowling_phase_economy,
        bowling.player_bowling_card,
        form.player_form_index,
        form.season_player_form,
        teams.team_performance,
        teams.head_to_head,
        venues.venue_pitch_report,
        venues.venue_scoring,
        venues.toss_impact_by_venue,
        venues.toss_analysis,
        matches.season_list,
        matches.match_header,
        matches.match_innings_summary,
    )
}

# The options with which each format keeps every value as it is.
OUTPUT_FORMATS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# The environment variable for each JDBC property that should not appear on a command line.
CREDENTIAL_ENV_VARS = {
    "user": "CREASELINE_DB_USER",
    "password": "CREASELINE_DB_PASSWORD",
}


def load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load match and ball-by-ball CSV files, and show the row counts."""
    formats = args.date_format or ISO_DATE_FORMATS
    return load.load_csv(
        spark, args.matches, args.deliveries, args.warehouse, args.as_of, formats
    )


def load_feeds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of Parquet feeds, check the keys, and show the row counts."""
    feeds = Feeds(spark, args.feeds)
    return load.load_feeds(feeds.matches, feeds.deliveries, args.warehouse, args.as_of)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the ball files that have landed since the last run into the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    balls = spark.readStream.schema(DELIVERIES_SCHEMA).parquet(args.landing)
    FactIngest(warehouse, args.progress, args.as_of).catch_up(balls)
    rollup.update_innings(warehouse)


def restate(spark: SparkSession, args: Namespace) -> None:
    """Apply the last row of each stored match in a folder of feeds, and let its balls follow."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    amendments.restate_matches(warehouse, Feeds(spark, args.feeds).matches, args.as_of)


def merge_registries(spark: SparkSession, args: Namespace) -> None:
    """Merge the player, club and ground registries into the dimensions."""
    feeds = Feeds(spark, args.feeds)
    warehouse = Warehouse(spark, args.warehouse)
    merges.merge_player_profiles(warehouse, feeds.player_updates, args.as_of)
    merges.store_player_history(warehouse, feeds.player_updates)
    merges.merge_team_profiles(warehouse, feeds.team_updates, args.as_of)
    merges.merge_venue_profiles(warehouse, feeds.venue_updates)


def refresh_innings(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the innings table from all balls."""
    rollup.rebuild_innings(Warehouse.existing(spark, args.warehouse))


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fail if a key is repeated or leads nowhere; else show each season's control totals."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    audit.check_integrity(warehouse)
    return audit.season_control_totals(warehouse).orderBy("season")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge each table's loads into one, and list the folders that are no longer read."""
    for table in Warehouse.existing(spark, args.warehouse).tables().values():
        table.compact()
        for folder in table.unread_folders():
            print(folder)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a standard report on the warehouse."""
    given = {"season": args.season, "pattern": args.pattern, "match_id": args.match_id}
    options = {name: value for name, value in given.items() if value is not None}
    warehouse = Warehouse.existing(spark, args.warehouse)
    try:
        inspect.signature(REPORTS[args.name]).bind(warehouse, **options)
    except TypeError as error:
        raise SystemExit(f"{args.name}: {error}") from error
    return REPORTS[args.name](warehouse, **options)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query over the warehouse's tables, report views and table functions."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    warehouse.publish_tables()
    views.publish_views(warehouse)
    views.publish_functions(warehouse)
    return spark.sql(args.query)


def export_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's panels as JSON files, for every season and all, and say where."""
    export = DashboardExport(spark, args.folder)
    export.write(Warehouse.existing(spark, args.warehouse))
    for panel in PANELS:
        print(export.folder(panel.name))


def export_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the star schema and the four report views to a JDBC database, and verify the star."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    login = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    database = Database(spark, args.url, login)
    export.export_star(warehouse, database)
    views.publish_views(warehouse)
    for view in views.CONTROL_COLUMNS:
        database.replace_table(view, spark.table(view))
    return export.verify_export(database)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any job straight on a folder of feeds, keeping no warehouse."""
    return all_queries()[args.name](spark, args.feeds)


def build_parser() -> ArgumentParser:
    """One subcommand for each function above."""
    dated = ArgumentParser(add_help=False)
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day from which new teams and players are valid (default: today)",
    )
    rows = ArgumentParser(add_help=False)
    rows.add_argument(
        "--output", help="write all rows to this new folder instead of showing some"
    )
    rows.add_argument("--format", choices=OUTPUT_FORMATS, default="parquet")
    rows.add_argument(
        "--show", type=int, default=50, help="how many rows to show (default: 50)"
    )

    parser = ArgumentParser(prog="creaseline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, arguments: str, *options: ArgumentParser
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        about = action.__doc__
        added = commands.add_parser(
            name, help=about, description=about, parents=options
        )
        added.set_defaults(action=action)
        for argument in arguments.split():
            added.add_argument(argument)
        return added

    files = command(load_csv, "warehouse matches deliveries", dated, rows)
    files.add_argument(
        "--date-format",
        action="append",
        help=f"may be repeated, and the first that fits a date is used (default: {ISO_DATE_FORMATS[0]})",
    )
    command(load_feeds, "warehouse feeds", dated, rows)
    command(ingest, "warehouse landing progress", dated)
    command(restate, "warehouse feeds", dated)
    command(merge_registries, "warehouse feeds", dated)
    command(refresh_innings, "warehouse")
    command(check, "warehouse", rows)
    command(compact, "warehouse")
    reports = command(report, "warehouse", rows)
    reports.add_argument("name", choices=REPORTS, metavar="name", help="%(choices)s")
    reports.add_argument("--season", type=int)
    reports.add_argument(
        "--pattern", help="a player's name, in which %% and _ are wildcards"
    )
    reports.add_argument("--match-id", type=int)
    command(sql, "warehouse query", rows)
    command(export_dashboard, "warehouse folder")
    command(export_database, "warehouse url", rows)
    jobs = command(run, "feeds", rows)
    jobs.add_argument("name", choices=all_queries(), metavar="name", help="%(choices)s")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active session if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("creaseline").setLevel(logging.INFO)
    try:
        result = args.action(SparkSession.getActiveSession() or build_session(), args)
        if result is not None:
            _write_or_show(result, args)
    except (AnalysisException, FileNotFoundError, audit.IntegrityError) as error:
        raise SystemExit(str(error)) from error


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.save(args.output, args.format, **OUTPUT_FORMATS[args.format])
    else:
        rows.show(args.show, truncate=False)
