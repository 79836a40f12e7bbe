"""Atomically updated JSON manifests for small state, such as the list of directories that make up a table."""

from __future__ import annotations

import json
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession

from netlens.sources import files


@dataclass(frozen=True)
class Manifest:
    """Single-writer state stored as versioned JSON files in ``folder``. The latest complete version is current."""

    spark: SparkSession
    folder: str

    def read(self) -> dict | None:
        """Return the current state, or None before the first commit. Partially written commits are skipped."""
        for version in reversed(self._numbers()):
            with suppress(json.JSONDecodeError):
                return json.loads(files.read_text(self.spark, self._file(version)))
        return None

    def commit(self, state: dict) -> str:
        """Write ``state`` as the next version and return the path of the new manifest file."""
        path = self._file(max(self._numbers(), default=0) + 1)
        files.create_text(self.spark, path, json.dumps(state))
        return path

    def _numbers(self) -> list[int]:
        names = files.glob_names(self.spark, f"{self.folder}/manifest-*.json")
        return sorted(
            int(name.removeprefix("manifest-").removesuffix(".json")) for name in names
        )

    def _file(self, version: int) -> str:
        return f"{self.folder}/manifest-{version:09d}.json"
