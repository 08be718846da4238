"""Registry of the queries that run on a feed directory, and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "creaseline.plans.exchange",
    "creaseline.plans.warehouse",
    "creaseline.plans.reports",
    "creaseline.plans.quality",
    "creaseline.plans.analysis",
    "creaseline.plans.networks",
    "creaseline.plans.estimates",
    "creaseline.plans.models",
    "creaseline.streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_duckdb_sql(query: Query, name: str | None = None) -> str | None:
    """Return the DuckDB SQL over the feed tables that is used to cross-check a query.

    Reads ``sql/<name>.sql`` from the query's package, where ``name`` defaults to the query's
    function name. Returns None if the file does not exist.
    """
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{name or query.__name__}.sql"
    return (
        with_cleaned_feed_ctes(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def with_cleaned_feed_ctes(statement: str) -> str:
    """Wrap a DuckDB statement with the CTEs defined in ``plans/sql/cleaned_feeds.sql``."""
    cte_file = files("creaseline.plans") / "sql" / "cleaned_feeds.sql"
    return f"{cte_file.read_text('utf-8')}SELECT * FROM (\n{statement}\n)"
