"""Small-file I/O and directory listings on any file system Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return the fully qualified URI, including the scheme even if the directory path omits it."""
        return self._system.makeQualified(self._at(name)).toString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._at(name)) if self.has(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.unfinished"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.has(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by someone else")
