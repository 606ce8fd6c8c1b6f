"""A versioned JSON document with atomic updates."""

import bisect
import json
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from whalewake.runtime import empty_frame
from whalewake.sources.folders import Folder


class Journal:
    """A commit log of sequentially numbered JSON files; the latest holds the current state."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def __len__(self) -> int:
        """Count entries by exponential search, since streams write too many to list each time."""
        bound = 1
        while self._has(bound):
            bound *= 2
        candidates = range(bound // 2 + 1, bound)
        return bound // 2 + bisect.bisect_left(
            candidates, True, key=lambda n: not self._has(n)
        )

    def record(self, entry: dict[str, Any]) -> None:
        """Commit a new entry as the latest version."""
        self.folder.write_text(_file_name(len(self) + 1), json.dumps(entry, indent=2))

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or None if the journal is empty."""
        count = len(self)
        return self.entry(count) if count else None

    def latest_frame(self, schema: StructType) -> DataFrame:
        """Return the latest entry as a single-row DataFrame, or no rows if the journal is empty."""
        spark, count = self.folder.spark, len(self)
        if not count:
            return empty_frame(spark, schema)
        return spark.read.json(
            (self.folder / _file_name(count)).path, schema, multiLine=True
        )

    def entry(self, version: int) -> dict[str, Any]:
        """Read an entry by its 1-based version number."""
        return json.loads(self.folder.read_text(_file_name(version)))

    def _has(self, version: int) -> bool:
        return self.folder.has(_file_name(version))


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
