"""Unpack a table of source files into a landing directory."""

from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from creaseline.sources.folders import Folder


def unpack_csv_files(files_df: DataFrame, path: str) -> str:
    """Write each row's ``csv_text`` to ``<path>/<file_no>.csv`` and return the directory URI.

    Executors write each file to a hidden temporary path and rename it when complete, so a failed
    or repeated task never exposes a partial file. The original file name is not used because it
    is neither unique nor path-safe.
    """
    folder = Folder(files_df.sparkSession, path)
    folder.create()
    uri = quote(folder.uri.replace("s3a://", "s3://", 1), safe=":/@")

    def write_files(batches):
        fs, root = FileSystem.from_uri(uri)
        temp_path = f"{root}/.{uuid4().hex}"
        for batch in batches:
            for file_no, csv_text in zip(batch["file_no"], batch["csv_text"]):
                with fs.open_output_stream(temp_path) as file:
                    file.write(csv_text.as_buffer())
                fs.move(temp_path, f"{root}/{file_no}.csv")
            yield batch.select(["file_no"])

    unpacked_df = files_df.select("file_no", "csv_text").mapInArrow(
        write_files, "file_no BIGINT"
    )
    unpacked_df.write.format("noop").mode("append").save()
    return folder.uri
