"""Read and write small metadata files on any file system Spark is configured for."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def literal_path(path: str) -> str:
    """Escape glob characters so that ``path`` is matched literally."""
    return GLOB_CHARACTER.sub(r"\\\g<0>", path)


class Folder:
    """A directory on a Hadoop-compatible file system. Names and globs are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def _at(self, name: str):
        return self._path_class(self.path, name)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._at(pattern)) or []

    def _load(self, path) -> dict[str, Any]:
        stream = self._fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def paths(self, pattern: str) -> list[str]:
        """Return the full paths matching ``pattern``, sorted by name."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._at(name))

    def read(self, name: str) -> dict[str, Any]:
        """Read and parse a JSON file."""
        return self._load(self._at(name))

    def read_all(self, pattern: str) -> list[dict[str, Any]]:
        """Read all JSON files matching ``pattern``, sorted by name."""
        return [self._load(status.getPath()) for status in self._matches(pattern)]

    def read_last(self, pattern: str) -> dict[str, Any] | None:
        """Read the matching JSON file whose name sorts last, or return None if nothing matches."""
        matches = self._matches(pattern)
        return self._load(matches[-1].getPath()) if matches else None

    def create(self, name: str, document: dict[str, Any]) -> None:
        """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._at(name)
        temp_path = self._path_class(
            target_path.getParent(), f".{uuid.uuid4().hex}.pending"
        )
        stream = self._fs.create(temp_path)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"Another writer has created {target_path.toString()}"
            )


class VersionLog:
    """An append-only log of JSON documents, versioned from 1. The highest version is current."""

    def __init__(self, folder: Folder, prefix: str):
        self._folder, self._prefix = folder, prefix

    def _name(self, version: int) -> str:
        return f"{self._prefix}/{version:010d}.json"

    def last(self) -> int:
        """Return the latest version, or 0 if empty. Exponential search avoids listing the files."""
        latest, step = 0, 1
        while self._folder.has(self._name(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * self._folder.has(self._name(latest + step))
        return latest

    def read(self, version: int) -> dict[str, Any] | None:
        """Read the document for ``version``, or return None for version 0."""
        return self._folder.read(self._name(version)) if version else None

    def create(self, version: int, document: dict[str, Any]) -> None:
        """Commit the next version. Raise ``FileExistsError`` on a concurrent write conflict."""
        self._folder.create(self._name(version), document)


class NewFolder(Folder):
    """A uniquely named directory created by this run. Only this folder type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete the directory and everything this run wrote to it."""
        self._fs.delete(self._path_class(self.path), True)
