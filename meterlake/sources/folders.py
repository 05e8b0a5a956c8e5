"""Folder metadata operations using the same Hadoop FileSystem as Spark's readers and writers."""

import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._new_path(path)
        self._files = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(raw_path)

    @cached_property
    def location(self) -> str:
        """The absolute path, including the scheme."""
        return self._path.toString().rstrip("/")

    @cached_property
    def encoded_location(self) -> str:
        """Host and path without the scheme, percent-encoded to match a scan's file metadata."""
        uri = self._path.toUri()
        return ((uri.getRawAuthority() or "") + uri.getRawPath()).rstrip("/")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        return self._files.exists(self._new_path(self._path, name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        prefix = f"{self.location}/"
        matches = (
            self._files.globStatus(self._new_path(escape_glob(prefix) + pattern)) or []
        )
        return sorted(
            match.getPath().toString().removeprefix(prefix) for match in matches
        )

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or subfolder to a new relative path, which must not already exist."""
        source, target = (
            self._new_path(self._path, child) for child in (name, new_name)
        )
        self._files.mkdirs(target.getParent())
        if self.holds(new_name) or not self._files.rename(source, target):
            raise OSError(f"cannot rename {name} to {new_name} in {self.location}")


class WorkingFolder(Folder):
    """A uniquely named folder that its creator can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
