"""Small-file I/O and directory listings for any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join path components onto a base path, which may be a URI."""
    return posixpath.join(str(base_path), *parts)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """A directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._locate()):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._locate())
        )

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in Spark's file listings."""
        return self._fs.makeQualified(self._locate()).toString()

    def overlaps(self, other: Folder) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        shorter, longer = sorted(
            (f"{folder.qualified_path()}/" for folder in (self, other)), key=len
        )
        return longer.startswith(shorter)

    def is_file(self) -> bool:
        """Return whether the path points to a single file."""
        return self._fs.isFile(self._locate())

    def count(self, pattern: str) -> int:
        """Count the entries whose names match a glob pattern."""
        return len(self._fs.globStatus(self._locate(pattern)) or ())

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._locate()).getLength()

    def takes_any_name(self) -> bool:
        """Return whether non-ASCII file names are supported. On local disk, this requires a JVM with a UTF-8 locale."""
        return (
            self._fs.getScheme() != "file"
            or self._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
        )

    def read_json(self, name: str) -> Any:
        """Parse a JSON file in the directory, or return None if it does not exist."""
        if not self._fs.exists(self._locate(name)):
            return None
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._locate(f".{name}.{uuid.uuid4().hex}")
        target_path = self._locate(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, sort_keys=True).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(join_path(self.path, name))

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._locate(name))
        self._fs.deleteOnExit(self._locate(name))
        return join_path(self.path, name)

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on scratch directories the caller has just created."""
        self._fs.delete(self._locate(), True)

    def _locate(self, *parts: str) -> Any:
        return self._hadoop_path(join_path(self.path, *parts))
