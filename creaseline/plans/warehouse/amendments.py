"""Apply match amendments to a loaded warehouse and propagate them to the deliveries."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from creaseline.operators.joins import (
    anti_join,
    semi_join,
    prefiltered_semi_join,
    except_all_by_key,
)
from creaseline.operators.ranking import first_n_per_key
from creaseline.plans import staging
from creaseline.plans.innings import MATCH_ATTRIBUTES
from creaseline.plans.warehouse import dimensions
from creaseline.plans.warehouse.facts import (
    ENTRY_KEY,
    MATCH_LOOKUP_COLUMNS,
    build_fact_rows,
    read_match_facts,
    validate_entries,
)
from creaseline.plans.warehouse.rollup import update_innings
from creaseline.plans.warehouse.star import Warehouse
from creaseline.session import run_concurrently, scratch_scope, materialize_parquet


def restate_matches(warehouse: Warehouse, raw_matches: DataFrame, as_of: date) -> None:
    """Update each stored match from its highest ``row_no`` in ``raw_matches``, including nulls.

    Date, season and venue changes propagate to the match's deliveries, which move between the fact
    and reject tables when a date is added or removed. Existing keys are preserved, and rows of
    other matches are not rewritten. The match dimension is updated last, so a restatement that
    fails at any point can be safely rerun.
    """
    with scratch_scope(warehouse.spark):
        latest = first_n_per_key(
            staging.stage_matches(raw_matches), ["match_id"], [desc("row_no")]
        )
        existing = prefiltered_semi_join(
            warehouse.dim_match.read(), raw_matches, "match_id"
        )
        existing_row_numbers = existing.selectExpr("match_id", "row_no AS stored_no")
        amended = materialize_parquet(
            latest.join(existing_row_numbers, "match_id").filter("row_no > stored_no")
        )
        if not amended.isEmpty():
            raw_amendments = semi_join(raw_matches, amended, ["match_id"])
            dimensions.load_independent_dimensions(
                warehouse, raw_amendments, None, as_of
            )
            updated_matches = materialize_parquet(
                dimensions.build_match_dimension_rows(warehouse, amended)
            )
            previous_matches = semi_join(existing, updated_matches, ["match_id"])
            stale_matches = materialize_parquet(
                anti_join(
                    previous_matches, updated_matches, [*MATCH_ATTRIBUTES, "venue_key"]
                )
            )
            run_concurrently(
                warehouse.spark,
                lambda: _restate_balls(warehouse, stale_matches, updated_matches),
                lambda: _restate_rejected_rows(
                    warehouse, raw_amendments, updated_matches
                ),
            )
            warehouse.dim_match.restate(updated_matches, updated_matches)
        update_innings(warehouse)


def _restate_balls(
    warehouse: Warehouse, stale_matches: DataFrame, updated_matches: DataFrame
) -> None:
    """Revalidate and rewrite all entries of ``stale_matches`` in the fact and reject tables."""
    if stale_matches.isEmpty():
        return
    facts = warehouse.fact_deliveries
    rejects = warehouse.rejected_deliveries
    # An interrupted run may have already written deliveries under their new date.
    existing_facts = read_match_facts(
        warehouse,
        stale_matches.union(
            semi_join(updated_matches, stale_matches, ["match_id"]).to(
                stale_matches.schema
            )
        ),
    )
    existing_facts = existing_facts.drop(*MATCH_LOOKUP_COLUMNS[1:]).withColumns(
        staging.flags_to_raw_columns()
    )
    existing_rejects = materialize_parquet(
        prefiltered_semi_join(rejects.read(), stale_matches, "match_id").drop("reason")
    )
    entries = except_all_by_key(
        existing_rejects, existing_facts, ENTRY_KEY
    ).unionByName(existing_facts, allowMissingColumns=True)
    entries = entries.select(*existing_rejects.columns, "delivery_key")
    entries = materialize_parquet(
        validate_entries(entries, updated_matches.select(*MATCH_LOOKUP_COLUMNS))
    )
    rejected = entries.filter("reason IS NOT NULL").select(rejects.schema.names)
    # Write each delivery to its new table before deleting it from the old one to avoid data loss.
    rejects.append(except_all_by_key(rejected, existing_rejects, ENTRY_KEY))
    facts.restate(
        stale_matches, build_fact_rows(warehouse, entries.filter("reason IS NULL"))
    )
    rejects.restate(stale_matches, rejected)


def _restate_rejected_rows(
    warehouse: Warehouse, raw_amendments: DataFrame, updated_matches: DataFrame
) -> None:
    """Remove each amended match's current row from the rejects and quarantine its other rows."""
    table = warehouse.rejected_matches
    candidates = prefiltered_semi_join(table.read(), updated_matches, "match_id").union(
        raw_amendments.to(table.schema)
    )
    rejected = dimensions.find_rejected_matches(
        candidates.dropDuplicates(dimensions.MATCH_ROW_KEY), updated_matches
    )
    table.restate(updated_matches, rejected)
