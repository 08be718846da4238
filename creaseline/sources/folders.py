"""Directory helpers for any file system Spark is configured for: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A thin wrapper around the Hadoop FileSystem API for a single path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path, which may be a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._path))

    def holds(self, name: str) -> bool:
        """Return whether the directory has a direct child called ``name``."""
        return self._files.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory is missing."""
        if not self._files.exists(self._path):
            return []
        # Fetch all paths as one string, since a Py4J call per entry is slow for large directories.
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return [line.rpartition("/")[2] for line in listing.splitlines()]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory, failing if it already exists."""
        self._files.create(self._path.suffix(f"/{name}"), False).close()

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)


class TemporaryFolder(Folder):
    """A uniquely named directory under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
