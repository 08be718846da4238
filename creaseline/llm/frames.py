"""DataFrame helpers that work regardless of any additional columns in the input."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct goes through ``explode`` so predicate pushdown cannot duplicate its expression.
    """
    temp_name = unique_column_name(df, "record")
    df = df.select("*", explode(array(struct_col)).alias(temp_name))
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def filter_preserving_schema(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame], *input_cols: str
) -> DataFrame:
    """Apply ``filter_fn`` and return the resulting rows with only the original columns.

    Columns other than ``doc_id``, ``text`` and ``input_cols`` are temporarily renamed so the
    filter cannot overwrite them.
    """
    required_cols = {name.lower() for name in ("doc_id", "text", *input_cols)}
    original_cols = docs.columns
    aliases = [
        name if name.lower() in required_cols else f"carried_{i}"
        for i, name in enumerate(original_cols)
    ]
    return filter_fn(docs.toDF(*aliases)).select(*aliases).toDF(*original_cols)


def refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current ``text``."""
    length = F.length("text").cast("bigint")
    return docs.withColumn("n_chars", length) if "n_chars" in docs.columns else docs


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null IDs, non-binary labels and conflicts."""
    return (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
