"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._hadoop.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a working directory created by this run."""
        self._hadoop.delete(self._path(directory), True)

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)
