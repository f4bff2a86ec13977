"""Directory operations on the file system configured for the Spark session."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._own = self._hadoop_path(self.path)
        self._files = self._own.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._own).toString()

    def names(self) -> list[str]:
        """List entry names, fetched from the JVM in bulk; empty if the directory does not exist."""
        if not self._files.exists(self._own):
            return []
        statuses = self._files.listStatus(self._own)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.child(name)))

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._own)

    def remove_child(self, name: str) -> None:
        self._files.delete(self._hadoop_path(self.child(name)), True)
