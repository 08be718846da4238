"""Joins against lookup tables that have one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnull, last, struct

from creaseline.operators.partitioning import fits_broadcast
from creaseline.session import materialize_parquet

# Maximum number of values per column to push down to a scan as an IN filter.
MAX_IN_LIST_VALUES = 500


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup`` on ``keys`` using null-safe equality.

    Use this wherever a join key may be skewed. Adaptive query execution splits a skewed partition
    only if both sides come directly from a shuffle that nothing else depends on. A plain equi-join
    shares its shuffle with an adjacent aggregation on the same key; a null-safe join gets its own.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = df.join(lookup.withColumnsRenamed(key_aliases), expr(join_condition), how)
    return joined if how in ("semi", "anti") else joined.drop(*key_aliases.values())


def semi_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``lookup``."""
    return null_safe_join(df, lookup.select(*keys).distinct(), keys, "semi")


def anti_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``lookup``."""
    return null_safe_join(df, lookup.select(*keys).distinct(), keys, "anti")


def prefilter_by_batch(
    df: DataFrame, batch: DataFrame, *columns: str, limit: int = MAX_IN_LIST_VALUES
) -> DataFrame:
    """Filter each of ``columns`` to the values in ``batch``, where cardinality is low enough.

    A column with at most ``limit`` distinct values in ``batch`` gets an IN filter, which is pushed
    down to prune partitions and row groups. Other columns are left to the downstream join.
    """
    for column in columns:
        values = [value for (value,) in batch.select(column).distinct().take(limit + 1)]
        if len(values) <= limit:
            df = df.filter(_null_safe_isin(column, values))
    return df


def _null_safe_isin(column: str, values: list) -> Column:
    non_null_values = [value for value in values if value is not None]
    # A SQL string sends thousands of ids in one JVM call instead of one call per id.
    if non_null_values and isinstance(non_null_values[0], int):
        in_list = expr(f"`{column}` IN ({', '.join(map(str, non_null_values))})")
    else:
        in_list = col(column).isin(non_null_values)
    return in_list | isnull(column) if None in values else in_list


def prefiltered_semi_join(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Like ``semi_join``, but push down a small batch's keys to scan less of a stored table."""
    prefiltered = prefilter_by_batch(df, batch, key)
    batch_keys = batch.select(key).distinct()
    can_broadcast = prefiltered is not df or fits_broadcast(batch_keys)
    return null_safe_join(
        prefiltered,
        broadcast(batch_keys) if can_broadcast else batch_keys,
        [key],
        "semi",
    )


def except_all_by_key(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the multiset difference of ``df`` and ``existing``, comparing rows by ``keys``."""
    existing_counts = materialize_parquet(
        existing.groupBy(*keys).agg(count("*").alias("_held"))
    )
    matched = null_safe_join(df, existing_counts, keys, "inner")
    surplus_count = expr("count(*) - max(_held) AS _missing")
    (max_surplus,) = (
        matched.groupBy(*keys).agg(surplus_count).agg(F.max("_missing")).first()
    )
    unmatched = (
        df if max_surplus is None else null_safe_join(df, existing_counts, keys, "anti")
    )
    if max_surplus is None or max_surplus <= 0:
        return unmatched
    surplus = matched.groupBy(*df.columns).agg(surplus_count).filter("_missing > 0")
    duplicates = surplus.withColumn("_missing", expr("explode(sequence(1, _missing))"))
    return unmatched.union(duplicates.drop("_missing"))


def flag_known(df: DataFrame, known_values: DataFrame, *columns: str) -> DataFrame:
    """Add ``<column>_known`` flags for membership in ``known_values``, a deduplicated column."""
    for column in columns:
        flags = known_values.selectExpr(
            f"{known_values.columns[0]} AS {column}", f"true AS {column}_known"
        )
        df = null_safe_join(df, flags, [column])
    return df.fillna(False, [f"{column}_known" for column in columns])


def nullify_unknown(df: DataFrame, known_values: DataFrame, *columns: str) -> DataFrame:
    """Replace values in ``columns`` with null if they are not in ``known_values``."""
    return flag_known(df, known_values, *columns).selectExpr(
        *(
            (
                f"CASE WHEN {name}_known THEN {name} END AS {name}"
                if name in columns
                else name
            )
            for name in df.columns
        )
    )


def versions_as_of(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, valid_from_col: str
) -> DataFrame:
    """Return the attributes of the version in effect for each ``key`` and ``date_col`` in ``df``.

    Joining ``df`` to the result gives an as-of join. ``versions`` must have at most one row per
    key and ``valid_from_col`` date. Versions and lookup dates are merged into one timeline, so a
    key's window holds at most two rows per calendar day and no row is joined to every version.
    """
    attributes = [
        name for name in versions.columns if name not in (key, valid_from_col)
    ]
    changes = versions.select(
        key, col(valid_from_col).alias(date_col), struct(*attributes).alias("_change")
    )
    timeline = changes.unionByName(
        df.select(key, date_col).distinct(), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, isnull("_change"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_version", last("_change", ignorenulls=True).over(running_window)
        )
        .filter("_change IS NULL")
        .select(key, date_col, "_version.*")
    )
