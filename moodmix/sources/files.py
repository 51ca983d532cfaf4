"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify the path, because file streams do not support relative paths.
        self.path = self._system.makeQualified(hadoop_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._system.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        """Return whether an existing entry is a folder rather than a file."""
        return self._system.getFileStatus(self._at(name)).isDirectory()

    def entries(self, name: str) -> list[str]:
        """Return the sorted names in a subfolder, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def files(self, name: str) -> Iterator[tuple[str, int, int]]:
        """Recursively yield the path, size and modification time of each file at ``name``."""
        listing = self._system.listFiles(self._at(name), True)
        while listing.hasNext():
            status = listing.next()
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        parent, _, _ = name.rpartition("/")
        temp_path = self._at(f"{parent}/_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(self / name)

    def _at(self, name: str):
        return self._new_path(self / name)
