"""Partitioning and broadcast helpers that measure size and skew to avoid shuffles where safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnull, when

# Maximum size of a DataFrame that a job explicitly broadcasts.
BROADCAST_BYTES = 10 * 1024 * 1024
# Ball-by-ball data compresses so well that a partition of typical byte size has too many rows to
# sort in memory.
ROWS_PER_TASK = 500_000


def count_total_and_max_per_key(rows: DataFrame, key: str) -> tuple[int, int]:
    """Return the total row count and the row count of the most frequent key."""
    key_counts = rows.groupBy(key).count()
    return tuple(
        key_counts.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        ).first()
    )


def estimate_num_partitions(row_count: int) -> int:
    """Return the number of partitions needed to sort ``row_count`` rows in memory."""
    return max(1, -(-row_count // ROWS_PER_TASK))


def has_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching keys, including null, with more than ``ROWS_PER_TASK`` rows."""
    hot_key_counts = rows.groupBy(key).count().filter(f"count > {ROWS_PER_TASK}")
    hot_keys = [value for value, _ in hot_key_counts.collect()]
    is_hot = col(key).isin([value for value in hot_keys if value is not None])
    return when(isnull(key), None in hot_keys).otherwise(is_hot)


def repartition_by_key(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition by ``key``, adding partitions as ``row_count`` grows to limit their size."""
    if (num_partitions := estimate_num_partitions(row_count)) == 1:
        return rows.repartition(key)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), key
    )


def repartition_packed(
    rows: DataFrame, key: str, row_count: int, pack_cols: Sequence[str]
) -> DataFrame:
    """Like ``repartition_by_key``, but bit-pack ``pack_cols`` into one BIGINT for the shuffle.

    A shuffle uses 8 bytes per field, so packing saves space for BIGINT columns with mostly small
    values. Rows with a value that is negative or too large for its bit field are sent unpacked.
    """
    bits = 62 // len(pack_cols)
    mask = (1 << bits) - 1
    shifts = {name: bits * index for index, name in enumerate(pack_cols)}
    can_pack = " AND ".join(
        f"coalesce({name} >= 0 AND {name} < {mask}, true)" for name in pack_cols
    )
    pack_expr = " | ".join(
        f"shiftleft(coalesce({name} + 1, 0), {shift})" for name, shift in shifts.items()
    )
    packed = rows.selectExpr(
        "*",
        f"IF({can_pack}, {pack_expr}, NULL) AS _packed",
        f"IF({can_pack}, NULL, struct({', '.join(pack_cols)})) AS _loose",
    )
    unpacked_cols = {
        name: expr(
            f"coalesce(_loose.{name}, nullif(shiftright(_packed, {shift}) & {mask}, 0) - 1)"
        )
        for name, shift in shifts.items()
    }
    return (
        repartition_by_key(packed.drop(*pack_cols), key, row_count)
        .withColumns(unpacked_cols)
        .select(rows.columns)
    )


def colocate_unless_skewed(
    rows: DataFrame, key: str, max_rows_per_key: int
) -> DataFrame:
    """Repartition by ``key`` unless a non-null key has more than ``max_rows_per_key`` rows.

    Downstream windows and aggregations whose keys include ``key`` then need no further shuffle. If
    a scan of the key column finds a hot key, the input is returned unchanged, and each downstream
    step shuffles on its own finer-grained keys after reducing its input.
    """
    row_count, max_key_count = count_total_and_max_per_key(
        rows.filter(f"{key} IS NOT NULL"), key
    )
    return (
        repartition_by_key(rows, key, row_count)
        if max_key_count <= max_rows_per_key
        else rows
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame of numeric and string columns is small enough to broadcast.

    Its in-memory size is estimated from 8 bytes per field plus the string lengths.
    """
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([str(8 * (len(rows.columns) + 1)), *string_sizes])
    return (
        rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= BROADCAST_BYTES
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure one side of a join and broadcast it if small, to avoid shuffling the other side."""
    return broadcast(rows) if fits_broadcast(rows) else rows
