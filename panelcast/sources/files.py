"""Read and write small text files, such as table metadata sidecars, on any file system Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoredPath:
    """A path in a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List the names of the entries in this directory."""
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Return the file's contents, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to the file, overwriting any existing contents."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
