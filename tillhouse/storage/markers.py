"""Commit markers and logs for any file system that Spark can write to."""

from __future__ import annotations

import contextlib
import json

from pyspark.sql import SparkSession

from tillhouse.session import get_file_system


class Markers:
    """A directory of marker files. Markers are empty, so they can never be partially written."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files, self._folder = get_file_system(spark, folder)

    def add(self, name: str | int) -> None:
        """Create marker ``name``; fails if another writer has already created it."""
        self._files.create(self._folder.suffix(f"/{name}"), False).close()

    def names(self) -> list[str]:
        """List the names of all markers."""
        if not self._files.exists(self._folder):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._folder)
        ]

    def numbers(self) -> list[int]:
        """Return the marker names as integers in ascending order. All names must be numeric."""
        return sorted(int(name) for name in self.names())


class RotatingJsonLog:
    """A log that retains the two latest versions of a JSON value by rotating through three files.

    A partially written file is invalid JSON and is ignored, so writes are effectively atomic.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files, self._folder = get_file_system(spark, folder)

    def add(self, version: int, value: object) -> None:
        """Write ``value`` as ``version``, which must be greater than all earlier versions."""
        name = min({"a", "b", "c"} - {name for _, name, _ in self._newest()})
        with contextlib.closing(
            self._files.create(self._folder.suffix(f"/{name}"), True)
        ) as file:
            file.write(json.dumps([version, value]).encode())

    def read(self) -> dict[int, object]:
        """Return the two latest values, keyed by version."""
        return {version: value for version, _, value in self._newest()}

    def _newest(self) -> list[tuple[int, str, object]]:
        entries = []
        for status in (
            self._files.listStatus(self._folder)
            if self._files.exists(self._folder)
            else []
        ):
            with contextlib.closing(
                self._files.open(status.getPath())
            ) as file, contextlib.suppress(ValueError):
                version, value = json.loads(file.readAllBytes())
                entries.append((version, status.getPath().getName(), value))
        return sorted(entries)[-2:]
