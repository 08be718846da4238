"""First-N, top-N and ranking operators for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from creaseline.operators.joins import null_safe_join


def first_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, ordered by ``order_by``.

    Spark also applies a literal row number limit before the shuffle, so each task shuffles at
    most ``n`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n:d}").drop("_place")


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], metric: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key by descending ``metric``, including ties."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(metric)))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {n:d}")


def with_rank(
    df: DataFrame, keys: Sequence[str], metric: str, rank_col: str
) -> DataFrame:
    """Rank the rows of each key by a descending count metric, such as runs or wickets.

    A plain rank window would sort a whole season's players in one task. This windows over only
    the distinct metric values, which are few: n distinct counts sum to about n * n / 2 or more.
    ``df`` is read twice, so checkpoint it if it is expensive to compute.
    """
    value_counts = df.groupBy(*keys, metric).agg(count("*").alias("_tied"))
    cumulative_count = F.sum("_tied").over(
        Window.partitionBy(*keys).orderBy(desc(metric))
    )
    ranks = value_counts.withColumn("_at_least", cumulative_count).selectExpr(
        *keys, metric, f"_at_least - _tied + 1 AS {rank_col}"
    )
    return null_safe_join(df, ranks, [*keys, metric])
