"""Load the delivery fact table and quarantine entries that fail validation."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    rank,
    row_number,
    when,
    xxhash64,
)

from creaseline.operators.joins import (
    anti_join,
    flag_known,
    semi_join,
    null_safe_join,
    prefilter_by_batch,
    prefiltered_semi_join,
    except_all_by_key,
)
from creaseline.operators.partitioning import (
    broadcast_if_small,
    repartition_by_key,
    repartition_packed,
    fits_broadcast,
    count_total_and_max_per_key,
    has_hot_key,
    estimate_num_partitions,
)
from creaseline.operators.reshape import distinct_values
from creaseline.plans import staging
from creaseline.plans.innings import MATCH_ATTRIBUTES
from creaseline.plans.warehouse.star import Warehouse
from creaseline.plans.warehouse.storage import SMALL_SPLIT_SETTINGS
from creaseline.session import (
    COMPACT_PARQUET_OPTIONS,
    changed_settings,
    run_concurrently,
    materialize_parquet,
)
from creaseline.sources.feeds import conform_to_deliveries_schema

# Rows with the same key are duplicates of one entry.
ENTRY_KEY = ("match_id", "entry_no")

# Match dimension columns joined onto each delivery.
MATCH_LOOKUP_COLUMNS = (
    *MATCH_ATTRIBUTES,
    "match_key",
    "date_key",
    "venue_key",
    "team1",
    "team2",
)

# Entry columns stored in the reject table but not in the fact table.
REJECT_ONLY_COLUMNS = ("remark", "bowled_at")

# Integer delivery columns whose values rarely exceed 30.
SMALL_INT_COLUMNS = (
    *staging.POSITION_COLUMNS[1:],
    "batsman_runs",
    "extra_runs",
    "total_runs",
    *staging.FLAG_COLUMNS,
)

# Maps each name column whose dimension lookup may miss to the columns that always resolve.
NAME_REFERENCE_COLUMNS = {
    "batting_team": "team1, team2",
    "bowling_team": "team1, team2",
    "player_dismissed": "batter, non_striker",
    "fielder": "bowler",
}
TEAMS = ("batting_team", "bowling_team")
OPEN_PLAYERS = ("player_dismissed", "fielder")

# Maximum number of entries that can be sorted without a shuffle, even if one task reads them all.
SMALL_LOAD_ROWS = 1_000_000

# Match-level errors take precedence over the entry-level error in ``fault``.
REJECT_REASON_SQL = """
    CASE
        WHEN match_id IS NULL THEN 'no_match_id'
        WHEN is_dated IS NULL THEN 'unknown_match'
        WHEN NOT is_dated THEN 'undated_match'
        ELSE fault
    END
"""
VALIDATION_ERROR_SQL = f"""
    CASE
        WHEN NOT ({staging.HAS_POSITION}) THEN 'no_position'
        WHEN coalesce(batter, '') = '' THEN 'no_batter'
        WHEN coalesce(bowler, '') = '' THEN 'no_bowler'
    END
"""


class BallBatch:
    """A batch of entries to load into the fact and reject tables. Its matches must be loaded first.

    The warehouse retains as many duplicates of an entry as the most seen in any single load. A
    stream may receive duplicates one at a time, so it passes its ``stream_id`` and deduplicates
    only against rows from other writers. Deliveries quarantined pending a match in ``raw_matches``
    are reprocessed with the batch. Existing rows are read only for the batch's own matches.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        raw_deliveries: DataFrame,
        raw_matches: DataFrame | None = None,
        stream_id: str | None = None,
    ):
        self._warehouse = warehouse
        self._from_others = lit(stream_id is None) | ~col("stream_id").eqNullSafe(
            stream_id
        )
        self._matches = warehouse.dim_match.read().select(*MATCH_LOOKUP_COLUMNS)
        self._rejects = warehouse.rejected_deliveries.read()
        self._freed = None
        tables = (warehouse.fact_deliveries, warehouse.rejected_deliveries)
        is_initial_load = raw_matches is not None and not any(
            table.commits() for table in tables
        )

        entries = conform_to_deliveries_schema(raw_deliveries)
        entries = entries.withColumn("stream_id", lit(stream_id).cast("string"))
        if not is_initial_load:
            self._narrow(entries, raw_matches)
            if raw_matches is not None:
                entries = self._with_waiting(entries)
        self._entries = entries
        self._judge()

    def store(self, label: str = "") -> None:
        """Write the facts and rejects, concurrently unless deliveries move between the tables."""
        if self._freed is None:
            steps = (
                partial(step, label) for step in (self.store_facts, self.store_rejects)
            )
            # Both steps override this setting. Set it here so neither resets it while the other runs.
            with changed_settings(self._judged.sparkSession, SMALL_SPLIT_SETTINGS):
                run_concurrently(self._warehouse.spark, *steps)
        else:
            self.store_facts(label)
            self.store_rejects(label)

    def store_facts(self, label: str = "") -> None:
        """Append the valid entries that are not already in the fact table."""
        table = self._warehouse.fact_deliveries
        if table.commits() != self._compared_with:
            self._judge()
        table.append(
            build_fact_rows(self._warehouse, self._judged.filter("reason IS NULL")),
            label,
        )

    def store_rejects(self, label: str = "") -> None:
        """Append new rejects and remove quarantined entries whose match has since arrived.

        Call this after ``store_facts``, so that a failure between the two loses no data.
        """
        table = self._warehouse.rejected_deliveries
        rejected = self._judged.filter("reason IS NOT NULL").select(table.schema.names)
        if table.commits():
            rejected = except_all_by_key(
                rejected, self._rejects.filter(self._from_others), ENTRY_KEY
            )
        with changed_settings(rejected.sparkSession, SMALL_SPLIT_SETTINGS):
            if self._freed is None:
                table.append(rejected, label)
            else:
                table.restate(self._freed, rejected)

    def _judge(self) -> None:
        self._compared_with, existing_facts = (
            self._warehouse.fact_deliveries.commits(),
            None,
        )
        if self._compared_with:
            existing_facts = read_match_facts(self._warehouse, self._matches).filter(
                self._from_others
            )
        self._judged = validate_new_entries(
            self._entries, self._matches, existing_facts
        )

    def _narrow(self, entries: DataFrame, raw_matches: DataFrame | None) -> None:
        incoming_keys = entries.select("match_id", "load_date")
        if raw_matches is not None:
            incoming_keys = incoming_keys.union(
                raw_matches.select(incoming_keys.columns)
            )
        batch_keys = materialize_parquet(incoming_keys.distinct())

        def read_batch_rejects() -> DataFrame:
            # An entry with a null match ID can only duplicate one with the same load date.
            null_id_dfs = (
                rows.filter("match_id IS NULL") for rows in (self._rejects, batch_keys)
            )
            matched_rejects = prefiltered_semi_join(
                self._rejects, batch_keys.filter("match_id IS NOT NULL"), "match_id"
            )
            return materialize_parquet(
                matched_rejects.union(prefiltered_semi_join(*null_id_dfs, "load_date"))
            )

        self._matches, self._rejects = run_concurrently(
            batch_keys.sparkSession,
            lambda: materialize_parquet(
                prefiltered_semi_join(self._matches, batch_keys, "match_id")
            ),
            read_batch_rejects,
        )

    def _with_waiting(self, entries: DataFrame) -> DataFrame:
        orphaned = self._rejects.filter("reason = 'unknown_match'").drop("reason")
        retryable = semi_join(orphaned, self._matches, ["match_id"])
        if retryable.isEmpty():
            return entries
        self._rejects, self._freed = (
            anti_join(self._rejects, retryable, ["match_id"]),
            retryable,
        )
        return except_all_by_key(entries, retryable, ENTRY_KEY).unionByName(retryable)


def read_match_facts(warehouse: Warehouse, matches: DataFrame) -> DataFrame:
    """Read the facts for the given stored matches, pruning the scan to their seasons and dates."""
    dated_matches = matches.filter("match_date IS NOT NULL")
    facts = prefilter_by_batch(
        warehouse.fact_deliveries.read(),
        dated_matches,
        "season",
        "match_date",
        "match_id",
    )
    return null_safe_join(
        facts,
        broadcast_if_small(dated_matches.select("match_id")),
        ["match_id"],
        "semi",
    )


def validate_entries(
    entries: DataFrame, matches: DataFrame, in_place: bool = False
) -> DataFrame:
    """Join each entry to its match and add the first reject ``reason``, or null if it is valid.

    Set ``in_place`` to reuse the partitioning of entries that are already partitioned by match.
    """
    match_lookup = matches.withColumn("is_dated", isnotnull("match_date"))
    rows = entries.withColumn("fault", expr(VALIDATION_ERROR_SQL))
    join_key = ["match_id"]
    rows = (
        rows.join(match_lookup, join_key, "left")
        if in_place
        else null_safe_join(rows, match_lookup, join_key)
    )
    return rows.withColumn("reason", expr(REJECT_REASON_SQL)).drop("fault")


def validate_new_entries(
    entries: DataFrame, matches: DataFrame, existing_facts: DataFrame | None = None
) -> DataFrame:
    """Apply ``validate_entries``, excluding the duplicates already in ``existing_facts``.

    The result is meant to be read twice. One shuffle by match serves both the match join and
    deduplication; a small initial load needs none. If a match ID (including null) has too many
    rows for one task, only those skewed rows take a separate path: their matches are broadcast
    and they are deduplicated by entry key.
    """
    rows = entries.withColumn("is_stored", lit(False))
    if existing_facts is not None:
        existing_keys = existing_facts.selectExpr(*ENTRY_KEY, "true AS is_stored")
        rows = rows.unionByName(existing_keys, allowMissingColumns=True)
    row_count, max_rows_per_match = count_total_and_max_per_key(rows, "match_id")
    if (
        existing_facts is None
        and row_count <= SMALL_LOAD_ROWS
        and fits_broadcast(matches)
    ):
        return validate_entries(entries, broadcast(matches))

    def validate_by_match(rows: DataFrame) -> DataFrame:
        rows = _repartition_by_match(rows, matches, row_count)
        rows = rows if existing_facts is None else _exclude_stored_copies(rows)
        return validate_entries(rows.drop("is_stored"), matches, in_place=True)

    if estimate_num_partitions(max_rows_per_match) == 1:
        return _write_to_scratch(validate_by_match(rows))
    is_hot_key = has_hot_key(rows, "match_id")
    skewed_entries = validate_entries(
        entries.filter(is_hot_key), broadcast(matches.filter(is_hot_key))
    )
    if existing_facts is not None:
        skewed_entries = _write_to_scratch(skewed_entries)
        new_entries = except_all_by_key(
            skewed_entries.filter("reason IS NULL"),
            existing_facts.filter(is_hot_key),
            ENTRY_KEY,
        )
        skewed_entries = new_entries.union(skewed_entries.filter("reason IS NOT NULL"))
    return _write_to_scratch(
        skewed_entries.unionByName(validate_by_match(rows.filter(~is_hot_key)))
    )


def _repartition_by_match(
    rows: DataFrame, matches: DataFrame, row_count: int
) -> DataFrame:
    """Repartition entries by match, packing the rows of large batches to reduce shuffle size."""
    if estimate_num_partitions(row_count) == 1:
        return repartition_by_key(rows, "match_id", row_count)
    dated_matches = matches.filter("match_date IS NOT NULL")
    join_key = ["match_id"]
    rejected_match_ids = materialize_parquet(
        anti_join(rows.select(join_key).distinct(), dated_matches, join_key)
    )
    if fits_broadcast(rejected_match_ids):
        rows = null_safe_join(
            rows,
            broadcast(rejected_match_ids.withColumn("is_refused", lit(True))),
            join_key,
        )
        rows = _clear_reject_only_columns(
            rows, f"is_refused OR {VALIDATION_ERROR_SQL} IS NOT NULL"
        ).drop("is_refused")
    return repartition_packed(rows, "match_id", row_count, SMALL_INT_COLUMNS)


def _exclude_stored_copies(rows: DataFrame) -> DataFrame:
    """Drop each ``is_stored`` row along with one valid incoming duplicate of the same entry."""
    entry_window = Window.partitionBy(*ENTRY_KEY).orderBy(
        desc("is_stored"), xxhash64(*rows.columns)
    )
    stored_count = count_if("is_stored").over(
        entry_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    duplicate_index = row_number().over(entry_window) - rank().over(entry_window)
    rows = rows.withColumn("is_new", duplicate_index >= stored_count)
    return rows.filter(
        f"NOT is_stored AND (is_new OR {VALIDATION_ERROR_SQL} IS NOT NULL)"
    ).drop("is_new")


def _clear_reject_only_columns(rows: DataFrame, reject_condition: str) -> DataFrame:
    """Null out the columns that the fact table does not store, except on rejected rows."""
    masked_columns = {
        name: when(expr(reject_condition), col(name)) for name in REJECT_ONLY_COLUMNS
    }
    return rows.withColumns(masked_columns)


def _write_to_scratch(rows: DataFrame) -> DataFrame:
    """Materialize validated entries as Parquet in scratch storage."""
    rows = _clear_reject_only_columns(rows, "reason IS NOT NULL")
    return materialize_parquet(
        rows, **COMPACT_PARQUET_OPTIONS, maxRecordsPerFile=SMALL_LOAD_ROWS
    )


def build_fact_rows(warehouse: Warehouse, valid_entries: DataFrame) -> DataFrame:
    """Build delivery fact rows from entries that passed validation."""
    passthrough_columns = [
        name for name in valid_entries.columns if name in ("stream_id", "delivery_key")
    ]
    balls = staging.stage_deliveries(
        valid_entries,
        ("batter", "bowler"),
        [*MATCH_LOOKUP_COLUMNS[1:], *passthrough_columns],
    )
    dim_team = warehouse.dim_team
    dim_player = warehouse.dim_player
    teams = dim_team.near(distinct_values(balls, TEAMS, "team_name"))
    players = dim_player.near(distinct_values(balls, OPEN_PLAYERS, "player_name"))
    teams = teams.select("team_name")
    players = players.select("player_name")
    if fits_broadcast(teams.union(players)):
        balls = _look_up_names(balls, broadcast(teams), broadcast(players))
    else:
        balls = _look_up_names_via_unmatched(balls, teams, players)

    foreign_keys = {
        f"{name}_key": dim_player.key_of(name) for name in staging.PLAYER_ROLES
    }
    for dimension, role_columns in ((dim_team, TEAMS), (dim_player, OPEN_PLAYERS)):
        foreign_keys |= {
            f"{name}_key": dimension.key_of(name, known=f"{name}_known")
            for name in role_columns
        }
    return balls.withColumns(foreign_keys)


def _look_up_names(balls: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    return flag_known(flag_known(balls, teams, *TEAMS), players, *OPEN_PLAYERS)


def _look_up_names_via_unmatched(
    balls: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Look up names in large dimensions by broadcasting the unmatched names, usually a small set."""
    unmatched_teams, unmatched_players = (
        materialize_parquet(
            anti_join(
                distinct_values(balls, role_columns, *dimension.columns),
                dimension,
                dimension.columns,
            )
        )
        for role_columns, dimension in ((TEAMS, teams), (OPEN_PLAYERS, players))
    )
    if not fits_broadcast(unmatched_teams.union(unmatched_players)):
        return _look_up_unresolved_names(balls, teams, players)
    balls = _look_up_names(
        balls, broadcast(unmatched_teams), broadcast(unmatched_players)
    )
    return balls.withColumns(
        {f"{name}_known": ~col(f"{name}_known") for name in NAME_REFERENCE_COLUMNS}
    )


def _look_up_unresolved_names(
    balls: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Look up names with shuffle joins when neither known nor unmatched names can be broadcast.

    Nearly all deliveries reference only the match's own teams and no additional players, so they
    skip the lookup. Only the remaining rows, mostly catches, go through the four shuffles.
    """
    is_resolved = " AND ".join(
        f"({name} IS NULL OR {name} IN ({reference_columns})) IS TRUE"
        for name, reference_columns in NAME_REFERENCE_COLUMNS.items()
    )
    resolved = balls.filter(is_resolved).selectExpr(
        "*", *(f"true AS {name}_known" for name in NAME_REFERENCE_COLUMNS)
    )
    return resolved.unionByName(
        _look_up_names(balls.filter(f"NOT ({is_resolved})"), teams, players)
    )
