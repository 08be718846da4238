"""Reader for CSV files whose headers differ from file to file.

Spark's CSV source applies one column order to all files, which would silently misalign columns
when senders use different layouts. This reader loads files as text and resolves columns against
each file's own header. Multiline cells are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from creaseline.functions.columns import aliased_columns
from creaseline.functions.parsing import parse_integer
from creaseline.operators.joins import null_safe_join, prefilter_by_batch
from creaseline.session import materialize_parquet
from creaseline.sources.folders import Folder

# Null markers commonly written by spreadsheets and DataFrame libraries.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A quoted or unquoted cell and its trailing comma. Possessive, to avoid stack overflow on long cells.
CELL_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

# File extensions of compression codecs whose framing only Hadoop can read.
HADOOP_CODECS = (".deflate", ".lz4", ".snappy")
HEAD_BYTES = 4096
# Column positions take about 200 bytes per file and are broadcast for up to this many files.
MAX_BROADCAST_FILES = 250_000

# Row lineage: the source file, a sort key for lines within that file, and the raw line.
LINEAGE_COLUMNS = ("file_path", "line_no", "line")


@dataclass(frozen=True)
class TextColumn:
    """An expected column, matched by ``name`` with ``alias`` as a fallback."""

    name: str
    alias: str | None = None
    needed: bool = False

    @property
    def spellings(self) -> tuple[str, ...]:
        return (self.name, self.alias) if self.alias else (self.name,)


@dataclass(frozen=True)
class IntegerColumn(TextColumn):
    """An expected integer column. Unparseable cells become null.

    Defaults to ``if_absent`` if the file lacks the column, or ``if_missing`` if a line has no value.
    """

    if_absent: int | None = None
    if_missing: int | None = None


def split_cells(line_col: str) -> Column:
    """Split a CSV line into an array of unquoted cells."""
    unquote_expr = """
        CASE WHEN length(cell) > 1 AND startswith(cell, '"') AND endswith(cell, '"')
        THEN replace(substr(cell, 2, length(cell) - 2), '""', '"') ELSE cell END
    """
    return expr(f"""CASE WHEN contains({line_col}, '"')
        THEN transform(regexp_extract_all({line_col} || ',', '{CELL_PATTERN}'), cell -> {unquote_expr})
        ELSE split({line_col}, ',') END""")


class CsvFiles:
    """Reader for a CSV file or a directory of CSV files.

    Supports LF, CRLF and CR line endings as well as compressed files. Large files are split
    across tasks if the format is splittable.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not Folder(spark, path).exists():
            raise FileNotFoundError(f"No CSV input at {path}")
        self._spark = spark
        self._path = str(path)

    def headers(self) -> DataFrame:
        """Return one row per file with its ``file_path`` and a ``header`` array of column names."""
        return self._first_lines[0].select(
            "file_path", split_cells("line").alias("header")
        )

    def read(self, columns: Sequence[TextColumn]) -> DataFrame:
        """Return one row per non-empty data line, with ``LINEAGE_COLUMNS`` and the given columns."""
        int_columns = [
            column for column in columns if isinstance(column, IntegerColumn)
        ]
        text_columns = [
            column for column in columns if not isinstance(column, IntegerColumn)
        ]
        lines_df = self._lines(
            text_places=_places(text_columns), number_places=_places(int_columns)
        )
        lines_df = lines_df.withColumn("cells", split_cells("line"))

        exprs = {
            column.name: f"numbers[{index}]" for index, column in enumerate(int_columns)
        }
        for index, column in enumerate(text_columns):
            cell = f"get(cells, text_places[{index}])"
            exprs[column.name] = (
                f"CASE WHEN {cell} NOT IN {MISSING_VALUES} THEN {cell} END"
            )
        return lines_df.withColumn("numbers", _parse_numbers(int_columns)).select(
            *LINEAGE_COLUMNS, *aliased_columns(**exprs)
        )

    def _lines(self, **header_exprs: Column) -> DataFrame:
        """Return the data lines joined with ``header_exprs``, evaluated once per file header."""
        layouts_df = self.headers().select(
            *aliased_columns(file="xxhash64(file_path)", **header_exprs)
        )
        layouts_df = (
            broadcast(layouts_df)
            if self._first_lines[1] <= MAX_BROADCAST_FILES
            else layouts_df
        )
        lines_df = self._all_lines().filter("NOT is_first AND line != ''")
        return null_safe_join(
            lines_df.withColumn("file", xxhash64("file_path")), layouts_df, ["file"]
        )

    def _all_lines(self, only: DataFrame | None = None) -> DataFrame:
        """Return all lines with ``LINEAGE_COLUMNS`` and an ``is_first`` flag marking each header.

        ``only`` is a best-effort filter: files that it does not list may be skipped.
        """

        @arrow_udf("boolean")
        def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            previous = None
            for values in map(np.asarray, batches):
                yield pa.array(np.r_[values[0] != previous, values[1:] != values[:-1]])
                previous = values[-1]

        path = col("_metadata.file_path")
        block_start = col("_metadata.file_block_start")
        is_new_block = differs_from_previous.asNondeterministic()(
            xxhash64(path, block_start)
        )
        line_no = struct(
            *aliased_columns(block=block_start, place="monotonically_increasing_id()")
        )
        lines_df = self._spark.read.text(self._path).withColumn("file_path", path)
        return (
            lines_df
            if only is None
            else prefilter_by_batch(lines_df, only, "file_path")
        ).select(
            path,
            *aliased_columns(
                line_no=line_no,
                line="value",
                is_first=is_new_block & (block_start == 0),
            ),
        )

    @cached_property
    def _first_lines(self) -> tuple[DataFrame, int]:
        """Each file's first ``line``, read from its leading bytes, and the file count.

        Falls back to a Spark scan only for files whose file system or codec Arrow cannot read.
        """

        def read_first_line(uri: str) -> str | None:
            if uri.endswith(HADOOP_CODECS):
                return None
            try:
                fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
                with fs.open_input_stream(path) as file:
                    head = chunk = file.read(HEAD_BYTES)
                    while chunk and not re.search(b"[\r\n]", chunk):
                        head += (chunk := file.read(len(head)))
            except (OSError, pa.ArrowException):
                return None
            return re.match(b"[^\r\n]*", head)[0].decode("utf-8-sig", "replace")

        @arrow_udf("string")
        def read_first_lines(uris: pa.Array) -> pa.Array:
            return pa.array(map(read_first_line, uris.to_pylist()), pa.string())

        files_df = (
            self._spark.read.format("binaryFile")
            .load(self._path)
            .select("_metadata.file_path")
        )
        headers_df = materialize_parquet(
            files_df.withColumn("line", read_first_lines("file_path"))
        )
        file_count, header_count = headers_df.selectExpr(
            "count(*)", "count(line)"
        ).first()
        if header_count < file_count:
            scanned_df = self._all_lines(only=headers_df.filter("line IS NULL")).filter(
                "is_first"
            )
            headers_df = materialize_parquet(
                headers_df.dropna()
                .union(scanned_df.select(*headers_df.columns))
                .distinct()
            )
        return headers_df, file_count


def _places(columns: Sequence[TextColumn]) -> Column:
    """Return each column's zero-based position in ``header``, or null if it is absent."""

    def build_position_expr(column: TextColumn) -> str:
        candidates = (
            f"nullif(array_position(header, '{name}'), 0)" for name in column.spellings
        )
        return f"INT(coalesce({', '.join(candidates)}) - 1)"

    return expr(f"array({', '.join(map(build_position_expr, columns))})")


def _parse_numbers(columns: Sequence[IntegerColumn]) -> Column:
    """Parse a line's integer cells into a single array.

    One expression per column would generate a method too large for the JVM to JIT-compile, and
    run several times slower than a single ``transform``.
    """
    if_absent = lit([column.if_absent for column in columns])
    if_missing = lit([column.if_missing for column in columns])

    def parse_cell(position: Column, index: Column) -> Column:
        cell = get("cells", position)
        is_missing = cell.isNull() | cell.isin(*MISSING_VALUES)
        default = when(position.isNull(), if_absent[index]).when(
            is_missing, if_missing[index]
        )
        return coalesce(parse_integer(cell), default)

    return transform("number_places", parse_cell)
