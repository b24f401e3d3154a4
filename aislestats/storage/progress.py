"""Progress checkpoints that let a job resume from its previous run."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from aislestats.storage import files


class ProgressCheckpoint:
    """Key-value state stored in a table's ``_progress.json`` file, which table readers ignore.

    A step is recorded after its data is written, so a crash in between only reruns that step.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._path = files.join(folder, "_progress.json")
        self._lock = threading.Lock()
        file_exists = files.exists(spark, self._path)
        self._notes = (
            json.loads(files.read_text(spark, self._path)) if file_exists else {}
        )

    def get(self, key: str, default: Any = None) -> Any:
        """Return the latest value for ``key``, or ``default`` if it is missing."""
        return self._notes.get(key, default)

    def record(self, updates: Mapping[str, Any]) -> None:
        """Atomically merge ``updates`` into the checkpoint."""
        with self._lock:
            merged = {**self._notes, **updates}
            files.write_text(self._spark, self._path, json.dumps(merged))
            self._notes = merged

    def is_empty(self) -> bool:
        """Return whether the checkpoint has no entries."""
        return not self._notes

    @contextmanager
    def changed_days(self, fingerprints: Mapping[str, int]) -> Iterator[list[str]]:
        """Yield the sorted days added, removed or modified since this context last succeeded.

        They stay marked as changed until the block succeeds, even if their fingerprints revert.
        """
        previous = self.get("days", {})
        changed = sorted({day for day, _ in previous.items() ^ fingerprints.items()})
        self.record({"days": {**previous, **dict.fromkeys(changed)}})
        yield changed
        self.record({"days": dict(fingerprints)})
