"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk. ``name`` arguments are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._written: set[str] = set()
        # PySpark has no public API for accessing the Hadoop FileSystem.
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._hadoop_path(self.path))

    def uri(self) -> str:
        """Return the fully qualified URI, for use by non-Spark readers and writers."""
        return (
            self._system.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.path}/{name}"

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        folder = self._resolve(name)
        if not self._system.exists(folder):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(folder)
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        with closing(self._system.open(self._resolve(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, text: str = "") -> None:
        """Create a small text file. Fail without overwriting if it already exists."""
        with closing(self._system.create(self._resolve(name), False)) as stream:
            stream.write(bytearray(text.encode()))

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as Parquet to a new subfolder. Fail if it already exists."""
        df.write.parquet(
            self.path_of(name), "errorifexists", list(partition_by) or None
        )
        self._written.add(name)

    def discard(self, name: str) -> None:
        """Delete a subfolder only if this instance wrote it."""
        if name in self._written:
            self._written.remove(name)
            self._system.delete(self._resolve(name), True)

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(self.path_of(name))
