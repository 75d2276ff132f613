"""Listing, renaming and marker file helpers for any file system configured in Spark."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Handles only metadata and marker files, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._root = self._fs.makeQualified(hadoop_path)

    @property
    def path(self) -> str:
        """The fully qualified path, in the form Spark readers and writers accept."""
        return self._root.toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._root.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def is_directory(self) -> bool:
        return self._fs.isDirectory(self._root)

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def create(self) -> None:
        if not self._fs.mkdirs(self._root):
            raise OSError(f"cannot create {self.path}")

    def size(self) -> int:
        """Return the total size in bytes of files at or under the path, which may be a glob."""
        statuses = self._fs.globStatus(self._root) or []
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted basenames of all paths matching a glob."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def move(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f".{name}.draft"
        stream = self._fs.create(self._child(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")
