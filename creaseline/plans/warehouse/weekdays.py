"""An analyst-style report in plain SQL that joins the dimensions on their surrogate keys."""

from pyspark.sql import DataFrame

from creaseline.functions.columns import normalize_numeric_types
from creaseline.plans.warehouse.star import Warehouse

WEEKDAY_SCORING_SQL = """
    SELECT
        venue.city, day.day_of_week, day.day_name, day.is_weekend,
        count(DISTINCT innings.match_key) AS matches,
        count(*) AS innings,
        round(CAST(sum(innings.total_runs) AS DECIMAL(22, 2)) / count(*), 1) AS avg_score
    FROM {fact_match_innings} AS innings
    JOIN {dim_match} AS played ON played.match_key = innings.match_key
    JOIN {dim_date} AS day ON day.date_key = innings.date_key
    LEFT JOIN {dim_venue} AS venue ON venue.venue_key = played.venue_key
    WHERE innings.inning IN (1, 2)
    GROUP BY ALL
"""


def weekday_scoring(warehouse: Warehouse) -> DataFrame:
    """Return match counts and the average score of innings 1 and 2, by city and day of week."""
    table_names = ("fact_match_innings", "dim_match", "dim_date", "dim_venue")
    tables = {name: warehouse.star()[name].read() for name in table_names}
    return normalize_numeric_types(warehouse.spark.sql(WEEKDAY_SCORING_SQL, **tables))
