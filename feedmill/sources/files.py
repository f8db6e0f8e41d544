"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a Hadoop glob pattern."""
        matches = self._system.globStatus((self / pattern)._path) or []
        return sorted(match.getPath().toString() for match in matches)

    def children(self) -> list["Location"]:
        """Return the directory's entries sorted by name, or an empty list if it does not exist."""
        return [Location(self.spark, path) for path in self.glob("*")]

    def usage(self) -> tuple[int, int]:
        """Return the number of files under this directory and their total size in bytes."""
        if not self.exists():
            return 0, 0
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file atomically by renaming a temporary file."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        temp_file.overwrite(content)
        temp_file.move_to(self)

    def overwrite(self, content: bytes) -> None:
        """Overwrite a small file in place. Not atomic: a crash can leave it truncated."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(Location):
    """A new, uniquely named directory. This is the only kind of path that the library deletes."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Remove the directory when the Spark application exits."""
        self._system.deleteOnExit(self._path)
