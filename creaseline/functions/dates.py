"""Calendar attributes and arrival periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from creaseline.functions.columns import aliased_columns


def date_attributes(date_col: str) -> list[Column]:
    """Return the date dimension attributes. Weekdays run from 0 (Monday) to 6 (Sunday)."""
    return aliased_columns(
        day_of_week=f"weekday({date_col})",
        day_name=f"date_format({date_col}, 'EEEE')",
        day_of_month=f"day({date_col})",
        month_num=f"month({date_col})",
        month_name=f"date_format({date_col}, 'MMMM')",
        quarter=f"quarter({date_col})",
        year=f"year({date_col})",
        league_season=f"year({date_col})",
        is_weekend=f"weekday({date_col}) >= 5",
    )


def period_conditions(date_col: str, cutoffs: Sequence[date]) -> list[Column]:
    """Return one predicate per period: one before the first cutoff, then one starting at each."""
    lower_bounds = ["true", *(f"{date_col} >= DATE '{cutoff}'" for cutoff in cutoffs)]
    upper_bounds = [*(f"{date_col} < DATE '{cutoff}'" for cutoff in cutoffs), "true"]
    return [
        expr(f"{lower} AND {upper}") for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def period_number(date_col: str, cutoffs: Sequence[date]) -> Column:
    """Return the one-based period number of a date, where each cutoff starts a new period."""
    return expr(
        " + ".join(
            ["1L", *(f"INT({date_col} >= DATE '{cutoff}')" for cutoff in cutoffs)]
        )
    )
