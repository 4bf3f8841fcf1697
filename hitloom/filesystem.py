"""Small-file I/O through the Hadoop FileSystem API, using Spark's configuration."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system; names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own: set[str] = set()

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def names(self, subdir: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it doesn't exist."""
        path = self._path(subdir)
        if not self._system.exists(path):
            return []
        return [status.getPath().getName() for status in self._system.listStatus(path)]

    def file_sizes(self, subdir: str) -> list[int]:
        """Return the size in bytes of each file in a subdirectory."""
        return [
            status.getLen() for status in self._system.listStatus(self._path(subdir))
        ]

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> bool:
        """Atomically create a new file. Return ``False`` if it already exists."""
        temp_name = self.new_name(f"{name}.draft-")
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(self._path(name)) or not self._system.rename(
            self._path(temp_name), self._path(name)
        ):
            self.discard(temp_name)
            return False
        self._own.remove(temp_name)
        self._own.add(name)
        return True

    def new_name(self, prefix: str) -> str:
        """Generate a unique name that only this instance may discard."""
        name = prefix + uuid.uuid4().hex
        self._own.add(name)
        return name

    def move_out(self, owned_dir: str, child: str, destination: str) -> None:
        """Move ``child`` out of a subdirectory this instance owns to an unused path, which it then also owns."""
        if owned_dir not in self._own or self._system.exists(self._path(destination)):
            raise ValueError(f"{owned_dir}/{child} may not be moved to {destination}")
        self._system.mkdirs(self._path(destination).getParent())
        if not self._system.rename(
            self._path(f"{owned_dir}/{child}"), self._path(destination)
        ):
            raise OSError(f"{owned_dir}/{child} could not be moved to {destination}")
        self._own.add(destination)

    def discard(self, name: str) -> None:
        """Delete a file or subdirectory created by this instance; do nothing for any other path."""
        if name in self._own:
            self._system.delete(self._path(name), True)
            self._own.remove(name)

    def _path(self, name: str) -> JavaObject:
        return self._path_type(self._root, name)
