"""Hadoop FileSystem helpers for file operations that the DataFrame API doesn't provide."""

from __future__ import annotations

import copy
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> Folder:
        """Return a handle to a subfolder, which doesn't have to exist."""
        subfolder = copy.copy(self)
        subfolder.path = f"{self.path}/{name}".rstrip("/")
        return subfolder

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme, in the form Spark reports file paths."""
        return self._fs.makeQualified(self._at("")).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which is portable across programs and machines."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString().rstrip("/")

    def create(self, name: str = "") -> None:
        """Create the folder or a subfolder if it doesn't exist."""
        self._fs.mkdirs(self._at(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self.exists(name) and self._fs.getFileStatus(self._at(name)).isFile()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def sizes(self) -> dict[str, int]:
        """Return each entry's size in bytes, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._fs.listStatus(self._at(""))
        }

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file. The file must not already exist."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. The target must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.child(temp_name).move("", self.child(name))

    def move(self, name: str, target: Folder) -> None:
        """Move an entry, or the folder itself if ``name`` is empty, to ``target/name``, which must not exist."""
        destination = target._at(name)
        if self._fs.exists(destination):
            raise FileExistsError(target.child(name).path)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(name), destination):
            raise OSError(f"Could not move {self.child(name).path} to {target.path}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._at(name), True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._fs.deleteOnExit(self._at(""))

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")
