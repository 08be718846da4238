"""Helpers for building select and aggregate expression lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType, IntegerType

REPORT_TYPE_CASTS = {DecimalType: "DOUBLE", IntegerType: "BIGINT"}


def aliased_columns(**expressions: str | Column) -> list[Column]:
    """Alias each Column or Spark SQL expression with its keyword name."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return aliased_columns(**{name: f"sum({name})" for name in names})


def normalize_numeric_types(df: DataFrame) -> DataFrame:
    """Cast integer columns to bigint and decimal columns to double, the standard report types."""
    casts = {
        field.name: expr(
            f"CAST(`{field.name}` AS {REPORT_TYPE_CASTS[type(field.dataType)]})"
        )
        for field in df.schema
        if type(field.dataType) in REPORT_TYPE_CASTS
    }
    return df.withColumns(casts) if casts else df
