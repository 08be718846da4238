"""Running and trailing windows over groups that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from creaseline.functions.columns import aliased_columns, sum_columns
from creaseline.operators.joins import null_safe_join
from creaseline.session import materialize_checkpoint


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], **exprs: str
) -> DataFrame:
    """Add a per-key running sum of each non-null expression; use ``"1"`` to number the rows.

    This is a two-level prefix sum. Range partitioning splits the rows into evenly sized blocks
    regardless of key skew. Running sums are computed within each block, then offset by the key's
    totals from preceding blocks. ``order_by`` should define a total order within each key.
    """
    blocks = materialize_checkpoint(
        df.repartitionByRange(*keys, *order_by).select(
            "*", *aliased_columns(_block="spark_partition_id()", **exprs)
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [f"_carried_{name}" for name in exprs]
    block_offsets = (
        blocks.groupBy(*keys, "_block")
        .agg(*sum_columns(*exprs))
        .withColumns(
            {
                offset_col: F.sum(name).over(preceding_window)
                for offset_col, name in zip(offset_cols, exprs)
            }
        )
        .filter(f"{offset_cols[0]} IS NOT NULL")
        .drop(*exprs)
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = blocks.withColumns(
        {name: F.sum(name).over(running_window) for name in exprs}
    )
    # Only one key can span each partition boundary, so there are fewer offset rows than partitions.
    return (
        null_safe_join(local_sums, broadcast(block_offsets), [*keys, "_block"])
        .withColumns(
            {
                name: expr(f"{name} + coalesce({offset_col}, 0)")
                for offset_col, name in zip(offset_cols, exprs)
            }
        )
        .drop("_block", *offset_cols)
    )


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    chunk_rows: int = 1000,
) -> DataFrame:
    """Add window columns that use at most ``lookback`` preceding rows.

    ``row_number_col`` must number each key's rows without gaps, and ``build_columns`` receives a
    window ordered by it. Each key is split into overlapping chunks, each of which includes a copy
    of the ``lookback`` rows before it.
    """
    chunk_size = max(chunk_rows, lookback)
    primary_chunk = f"{row_number_col} DIV {chunk_size}"
    chunk_ids = expr(
        f"explode(sequence({primary_chunk}, ({row_number_col} + {lookback}) DIV {chunk_size}))"
    )
    return (
        df.withColumn("_chunk", chunk_ids)
        .withColumns(
            build_columns(Window.partitionBy(*keys, "_chunk").orderBy(row_number_col))
        )
        .filter(f"_chunk = {primary_chunk}")
        .drop("_chunk")
    )
