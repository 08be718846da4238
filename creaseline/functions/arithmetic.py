"""Rates and means with exact decimal rounding.

Reports sort, subtract and bucket rounded values, so a rounding error can change which rows appear.
Doubles round some ties incorrectly (23/40 would give 0.57), so all division here uses decimals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def ratio(numerator: str, denominator: str, places: int = 2) -> Column:
    """Divide and round half away from zero. Returns null if the denominator is zero."""
    return expr(
        f"round(try_divide(CAST({numerator} AS DECIMAL(22, 2)), {denominator}), {places})"
    )


def percentage(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return ratio(f"100 * ({part})", total, places=1)


def mean(value: str, places: int = 2, where: str | None = None) -> Column:
    """Aggregate non-null values into a rounded mean, optionally filtered by ``where``."""
    if where:
        value = f"CASE WHEN {where} THEN {value} END"
    return ratio(f"sum({value})", f"count({value})", places)


def bucketize(value: str, low: str, high: str, labels: tuple[str, str, str]) -> Column:
    """Label a value as below ``low``, in range, or above ``high``. Nulls get the middle label."""
    low_label, mid_label, high_label = labels
    return (
        when(expr(f"{value} > {high}"), high_label)
        .when(expr(f"{value} < {low}"), low_label)
        .otherwise(mid_label)
    )
