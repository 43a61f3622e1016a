"""Directory utilities for any file system Spark supports: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory path with basic operations backed by the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(self._path).toString()
        self.name: str = self._path.getName()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def mark(self, state: str) -> None:
        """Create a `_<state>` marker. Spark's readers skip it because of the leading underscore."""
        (self / f"_{state}").make()

    def is_marked(self, state: str) -> bool:
        """Return whether the `_<state>` marker exists, from this run or an earlier one."""
        return (self / f"_{state}").exists()

    def children(self) -> list["Folder"]:
        """Return the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path)
        return [Folder(self.spark, entry.getPath().toString()) for entry in entries]

    def make(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._path)


class ScratchDirectory(Folder):
    """A uniquely named temporary directory. Owned by this run, it is the only deletable Folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}_{uuid.uuid4().hex}")
        self.make()

    def add_file(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its URI."""
        file = self / name
        stream = self._files.create(file._path)
        try:
            stream.write(content)
        finally:
            stream.close()
        return file.uri

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
