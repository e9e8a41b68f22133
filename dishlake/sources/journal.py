"""A journal of started and completed steps, used to resume a job after a restart."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from dishlake.sources import files


@dataclass(frozen=True)
class Journal:
    """Stores one small JSON file per step, moved from ``open`` to ``done`` on completion."""

    spark: SparkSession
    path: str

    def begin(self, step: str, **details) -> None:
        """Record ``step`` as started, before it makes any changes."""
        files.write_text_atomic(
            self.spark, f"{self.path}/open/{step}", json.dumps(details)
        )

    def finish(self, step: str) -> None:
        """Mark a started step as completed."""
        files.move(self.spark, f"{self.path}/open/{step}", f"{self.path}/done/{step}")

    def record(self, step: str, **details) -> None:
        """Record a completed step that is idempotent and therefore needs no :meth:`begin`."""
        files.write_text_atomic(
            self.spark, f"{self.path}/done/{step}", json.dumps(details)
        )

    def record_next(self, **details) -> None:
        """Record a full state snapshot under the next version number."""
        self.record(f"{len(self._steps('done')):08}", **details)

    def latest(self) -> dict | None:
        """Return the latest snapshot written by :meth:`record_next`, or None."""
        steps = self._steps("done")
        return self.details(steps[-1]) if steps else None

    def details(self, step: str) -> dict | None:
        """Return the details recorded for ``step``, or None if it has not completed."""
        path = f"{self.path}/done/{step}"
        if not files.exists(self.spark, path):
            return None
        return json.loads(files.read_text(self.spark, path))

    def unfinished(self) -> dict[str, dict]:
        """Return the steps that started but have not completed, with their details."""
        return self._entries("open")

    def finished(self) -> dict[str, dict]:
        """Return all completed steps with their details."""
        return self._entries("done")

    def _steps(self, state: str) -> list[str]:
        names = files.list_child_names(self.spark, f"{self.path}/{state}")
        return [name for name in names if not name.startswith(".")]

    def _entries(self, state: str) -> dict[str, dict]:
        return {
            step: json.loads(files.read_text(self.spark, f"{self.path}/{state}/{step}"))
            for step in self._steps(state)
        }
