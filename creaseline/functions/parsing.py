"""Parse strings into typed values. Malformed input returns null instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    expr,
    substring_index,
    try_to_date,
    when,
)

ISO_DATE_FORMATS = ("yyyy-MM-dd",)


def parse_season_year(text: str) -> Column:
    """Parse a season's start year: both ``2019`` and ``2019/20`` return 2019."""
    return expr(f"try_cast(trim(substring_index({text}, '/', 1)) AS BIGINT)")


def parse_integer(text: Column) -> Column:
    """Parse an integer, accepting spreadsheet-style ``4.0``. Large ids keep full precision."""
    integer_part = substring_index(text, ".", 1)
    return when(text.rlike("^[+-]?[0-9]+([.]0+)?$"), integer_part.try_cast("bigint"))


def parse_date(text: str, patterns: str | Sequence[str] = ISO_DATE_FORMATS) -> Column:
    """Parse a date using the first Spark datetime pattern that matches exactly."""
    return coalesce(*_parse_with_each_pattern(text, patterns))


def is_ambiguous_date(text: str, patterns: str | Sequence[str]) -> Column:
    """Return whether any two patterns parse the text as different dates."""
    parsed_dates = array(*_parse_with_each_pattern(text, patterns))
    return ~array_min(parsed_dates).eqNullSafe(array_max(parsed_dates))


def _parse_with_each_pattern(text: str, patterns: str | Sequence[str]) -> list[Column]:
    patterns = [patterns] if isinstance(patterns, str) else patterns
    return [try_to_date(text, pattern) for pattern in patterns]
