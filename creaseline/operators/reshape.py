"""Unpivot columns of the same type into rows in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_values(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Return the distinct non-null values across ``columns``."""
    values = df.selectExpr(
        f"stack({len(columns)}, {', '.join(columns)}) AS {output_col}"
    )
    return values.filter(f"{output_col} IS NOT NULL").distinct()
