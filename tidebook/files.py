"""Lightweight file operations on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A local or remote directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_type(location)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._fs.makeQualified(path).toString().rstrip("/")

    def path_of(self, name: str) -> str:
        """Return the fully qualified path of an entry in this directory."""
        return f"{self.location}/{name}"

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this directory."""
        return [
            self._relative(match)
            for match in self._fs.globStatus(self._child(pattern)) or []
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last path that `glob` would return, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._child(pattern))
        return self._relative(matches[-1]) if matches else None

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read an entire small file as UTF-8 text."""
        stream = self._fs.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it. Fails if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Fails if the target already exists."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(self.path_of(new_name))

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Use only on paths the caller created in the current run."""
        self._fs.delete(self._child(name), True)

    def _relative(self, status: JavaObject) -> str:
        return status.getPath().toString().removeprefix(f"{self.location}/")

    def _child(self, name: str) -> JavaObject:
        return self._path_type(self.path_of(name))
