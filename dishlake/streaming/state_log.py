"""Log-structured keyed state for streams, with update cost proportional to batch size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.sources.partitioned import PartitionedTable, Transform

RUNS_PER_MERGE = 16


@dataclass(frozen=True)
class StateLog:
    """A merge-on-read table keyed by ``key`` and stored as runs of changes.

    ``combine`` must be insensitive to row order and duplicates, like min and max, which makes batch
    retries idempotent. Every 16th batch compacts the runs of the last 16 batches, every 256th those of
    the last 256, and so on. Both the run count and write amplification therefore grow only
    logarithmically with the number of batches.
    """

    table: PartitionedTable
    key: str
    combine: Transform

    @classmethod
    def at(
        cls, path: str, key: str, combine: Transform, template_df: DataFrame
    ) -> "StateLog":
        """Open the log at ``path`` and declare its schema so it is readable before any batch."""
        table = PartitionedTable(template_df.sparkSession, path, "run")
        table.declare(_with_run_number(combine(template_df), 0).schema)
        return cls(table, key, combine)

    def entries(self) -> DataFrame:
        """Return the unmerged rows from all runs."""
        return self.table.read().drop("run")

    def read(self) -> DataFrame:
        """Return the merged state, with one row per key."""
        return self.combine(self.entries())

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's changes as a run, then compact runs if compaction is due."""
        self.table.append(_with_run_number(self.combine(changes), batch_id))
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * RUNS_PER_MERGE) == 0:
            compaction_span *= RUNS_PER_MERGE
        runs = [
            run
            for run in self.table.partitions()
            if int(run) > batch_id - compaction_span
        ]
        if len(runs) > 1:
            self.table.rewrite(
                sorted({*runs, str(batch_id)}),
                lambda existing_df: _with_run_number(
                    self.combine(existing_df), batch_id
                ),
                step=f"merge-{batch_id}",
                arrange=lambda rows: rows.orderBy(self.key),
            )


def _with_run_number(rows: DataFrame, number: int) -> DataFrame:
    return rows.withColumn("run", F.lit(number).cast("long"))
