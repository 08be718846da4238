"""Helpers for running NumPy code over a text column in size-bounded slices."""

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import creaseline
from creaseline.llm.frames import with_struct_fields

SLICE_BYTES = 1 << 20


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Append this package's location on the driver to the Python workers' ``PYTHONPATH``."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(creaseline.__file__).resolve().parents[1])
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split texts into slices, each exceeding ``target_bytes`` by less than its last text's size."""
    # Add a per-row memory overhead so that slices of empty texts stay bounded.
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 64
    slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Sequence],
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on one slice of rows at a time.

    ``compute`` receives one list per column in ``inputs``, the first of which must be the text
    bytes, and returns one sequence per output column. No other columns are sent to Python.
    """
    add_package_to_worker_path(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    @arrow_udf(return_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_bytes(columns[0], slice_bytes):
                outputs = compute(
                    *(column[row_slice].to_pylist() for column in columns)
                )
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(outputs, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return with_struct_fields(df, compute_udf(input_struct))
