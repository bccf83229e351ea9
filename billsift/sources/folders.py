"""Hadoop FileSystem wrapper for small-file operations on local disk, HDFS or object storage."""

import hashlib
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Relative names are resolved against it; absolute paths are used as is."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._files.makeQualified(root)

    @classmethod
    def holding(cls, spark: SparkSession, path: str) -> tuple["Folder", str]:
        """Return the parent directory and base name of `path`."""
        qualified_path = cls(spark, path)._root
        return (
            cls(spark, qualified_path.getParent().toString()),
            qualified_path.getName(),
        )

    def __str__(self) -> str:
        return self._root.toString()

    def path(self, name: str) -> str:
        return self._child(name).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        ]

    def n_bytes(self, name: str) -> int:
        """Return the total size in bytes of the files at or under `name`."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(self.path(name))

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory, failing if the destination exists."""
        self._files.mkdirs(self._child(new_name).getParent())
        if self.exists(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"cannot move {self.path(name)} to {self.path(new_name)}")

    def fingerprint(self, name: str) -> str:
        """Return a hash of the paths, sizes and modification times of the files at or under `name`."""
        listing = self._files.listFiles(self._child(name), True)
        file_stats = []
        while listing.hasNext():
            status = listing.next()
            file_stats.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
        return hashlib.sha256(repr(sorted(file_stats)).encode()).hexdigest()

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self._root, name)
