"""Checks for incoming rows that violate warehouse constraints or fail a dimension lookup."""

from pyspark.sql import DataFrame

from creaseline.functions.columns import aliased_columns
from creaseline.plans.staging import (
    blanks_to_null,
    extract_player_names,
    extract_team_names,
)

REQUIRED_COLUMNS = {
    "raw_matches": ("match_id", "match_date", "venue"),
    "raw_deliveries": (
        "match_id",
        "inning",
        "over_num",
        "ball_num",
        "batter",
        "bowler",
    ),
}

# Maximum column lengths, in characters, in a relational copy of the warehouse.
LENGTH_LIMITS = {
    "raw_matches": {
        "venue": 150,
        "city": 80,
        "team1": 100,
        "team2": 100,
        "toss_decision": 10,
    },
    "raw_deliveries": {
        "batter": 100,
        "bowler": 100,
        "non_striker": 100,
        "player_dismissed": 100,
        "dismissal_kind": 40,
    },
}

# Map each lookup column to the dimension it references.
MATCH_LOOKUPS = {"toss_winner": "team", "winner": "team", "player_of_match": "player"}
DELIVERY_LOOKUPS = {
    "batting_team": "team",
    "bowling_team": "team",
    "player_dismissed": "player",
    "fielder": "player",
}


def constraint_violations(
    raw_matches: DataFrame, raw_deliveries: DataFrame
) -> DataFrame:
    """Return the violation count for each not-null, length, unique and foreign key constraint.

    Row-level violations are counted per match ID, and the key constraints are evaluated on those
    aggregates, so deliveries are scanned only once.
    """
    match_counts = _count_violations_per_match("raw_matches", raw_matches)
    delivery_counts = _count_violations_per_match(
        "raw_deliveries", raw_deliveries
    ).join(match_counts.selectExpr("match_id", "true AS is_known"), "match_id", "left")
    duplicate_count_sql = "sum(row_count - 1) FILTER (WHERE match_id IS NOT NULL)"
    orphan_count_sql = (
        "sum(row_count) FILTER (WHERE match_id IS NOT NULL AND is_known IS NULL)"
    )
    return _total_violations_per_rule(
        "raw_matches", match_counts, "unique", duplicate_count_sql
    ).union(
        _total_violations_per_rule(
            "raw_deliveries", delivery_counts, "foreign_key", orphan_count_sql
        )
    )


def _violation_conditions(table: str) -> dict[tuple[str, str], str]:
    """Map each (column, rule) pair to a SQL predicate that matches violating rows."""
    conditions = {
        (column, "not_null"): f"{column} IS NULL" for column in REQUIRED_COLUMNS[table]
    }
    for column, limit in LENGTH_LIMITS[table].items():
        conditions[column, "length"] = f"length({column}) > {limit}"
    return conditions


def _count_violations_per_match(table: str, df: DataFrame) -> DataFrame:
    count_exprs = {
        "_".join(rule): f"count_if({condition})"
        for rule, condition in _violation_conditions(table).items()
    }
    return (
        blanks_to_null(df)
        .groupBy("match_id")
        .agg(*aliased_columns(row_count="count(*)", **count_exprs))
    )


def _total_violations_per_rule(
    table: str, counts_per_match: DataFrame, key_rule: str, key_violations_sql: str
) -> DataFrame:
    agg_exprs = {
        rule: f"sum({'_'.join(rule)})" for rule in _violation_conditions(table)
    }
    agg_exprs["match_id", key_rule] = key_violations_sql
    stack_args = ", ".join(
        f"'{column}', '{rule}', coalesce({column}_{rule}, 0)"
        for column, rule in agg_exprs
    )
    totals = counts_per_match.agg(
        *aliased_columns(**{"_".join(rule): expr for rule, expr in agg_exprs.items()})
    )
    return totals.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(agg_exprs)}, {stack_args}) AS (column_name, rule, violations)",
    )


def unresolved_names(raw_matches: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Return names missing from their dimension, with row and match counts per source column."""
    references = _unpivot_lookup_names(raw_matches, MATCH_LOOKUPS).union(
        _unpivot_lookup_names(raw_deliveries, DELIVERY_LOOKUPS)
    )
    reference_counts = references.groupBy(
        "source_column", "kind", "unresolved_name"
    ).agg(*aliased_columns(row_count="count(*)", matches="count(DISTINCT match_id)"))
    teams = extract_team_names(raw_matches).selectExpr(
        "'team' AS kind", "team_name AS unresolved_name"
    )
    known_names = teams.union(
        extract_player_names(raw_deliveries).selectExpr("'player'", "player_name")
    )
    # An anti join would be pushed below the aggregate and shuffle every unaggregated row.
    return (
        reference_counts.join(
            known_names.selectExpr("*", "true AS is_known"),
            ["kind", "unresolved_name"],
            "left",
        )
        .filter("is_known IS NULL")
        .select("source_column", "unresolved_name", "row_count", "matches")
    )


def _unpivot_lookup_names(df: DataFrame, lookups: dict[str, str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{column}', '{dimension}', {column}" for column, dimension in lookups.items()
    )
    stack_sql = (
        f"stack({len(lookups)}, {stack_args}) AS (source_column, kind, unresolved_name)"
    )
    return df.selectExpr("match_id", stack_sql).filter("unresolved_name != ''")
