"""Directory operations on any file system accessible to the Spark session."""

import uuid
from typing import Self

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against its warehouse directory."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small new file in the directory and return its path."""
        file = self.child(name)
        stream = self._file_system.create(file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return file.path

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = (
            self._file_system.globStatus(self._hadoop_path.suffix(f"/{pattern}")) or ()
        )
        return sorted(status.getPath().getName() for status in matches)

    def rename(self, target: "Folder") -> None:
        """Rename the directory so all its files appear at ``target`` at once. The target must not exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not rename {self.path} to {target.path}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted after a ``with`` block, or otherwise on application exit.

    This is the only kind of directory the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/hustings-{uuid.uuid4().hex}")
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._hadoop_path, True)
