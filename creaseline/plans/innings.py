"""Aggregation of ball-level data to innings level.

All stored measures are additive, so partial aggregates can be merged across loads or across team
name variants that resolve to the same canonical name.
"""

from pyspark.sql import DataFrame

from creaseline.functions.columns import aliased_columns, sum_columns
from creaseline.functions.cricket import balls_to_overs, run_rate

MATCH_ATTRIBUTES = ("match_id", "match_date", "season", "venue_name")
INNINGS_KEY = ("inning", "batting_team", "bowling_team")

# Wides and no-balls count as balls here. Phase totals are null if the phase has no balls.
INNINGS_MEASURES = {
    "balls": "count(*)",
    "total_runs": "sum(total_runs)",
    "total_wickets": "count_if(is_wicket)",
    "extras": "sum(extra_runs)",
    "powerplay_runs": "sum(total_runs) FILTER (WHERE phase = 'Powerplay')",
    "middle_runs": "sum(total_runs) FILTER (WHERE phase = 'Middle')",
    "death_runs": "sum(total_runs) FILTER (WHERE phase = 'Death')",
}


def aggregate_innings(partial_totals: DataFrame, **extra_aggs: str) -> DataFrame:
    """Merge partial aggregates per innings and compute overs, run rate and any ``extra_aggs``."""
    return partial_totals.groupBy(*MATCH_ATTRIBUTES, *INNINGS_KEY).agg(
        *sum_columns(*INNINGS_MEASURES),
        *aliased_columns(
            total_overs=balls_to_overs("sum(balls)"),
            run_rate=run_rate("sum(total_runs)", "sum(balls)"),
        ),
        *aliased_columns(**extra_aggs),
    )
