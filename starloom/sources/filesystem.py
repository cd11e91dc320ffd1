"""Path and metadata file utilities for any file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the wildcard characters in `path`, since Spark readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory in a Hadoop file system (local, HDFS or object store). It need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI, as expected by non-Hadoop libraries."""
        return self._root.toUri().toASCIIString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str | None = None) -> bool:
        """Return whether the directory, or the entry `name` under it, exists."""
        return self._system.exists(self._new_path(self / name) if name else self._root)

    def contains(self, other: Folder) -> bool:
        """Return whether `other` is this directory or one of its descendants."""
        return f"{other.path}/".startswith(f"{self.path}/")

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def names(self) -> list[str]:
        """List the directory's entries, excluding those Spark treats as hidden (`_` or `.` prefix)."""
        entries = [
            status.getPath().getName() for status in self._system.listStatus(self._root)
        ]
        return sorted(
            name for name in entries if not re.fullmatch(r"_[^=]*|\..*", name, re.S)
        )

    def move_entries(self, target: Folder) -> None:
        """Move the entries into `target` by renaming, merging partition directories of the same name."""
        for name in self.names():
            source = self._new_path(self / name)
            if "=" in name and target.exists(name):
                Folder(self._spark, self / name).move_entries(
                    Folder(self._spark, target / name)
                )
            elif not self._system.rename(source, self._new_path(target / name)):
                raise OSError(f"{self / name} could not be moved to {target.path}")

    def read_text(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists(name):
            return ""
        stream = self._system.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._system.create(self._new_path(self / name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class OwnedFolder(Folder):
    """A uniquely named directory created by this run, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/starloom-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._root)
        self._system.delete(self._root, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._root)
