"""Compact the small files produced by daily appends and late-arriving data."""

import logging
from math import ceil

from pyspark.sql import DataFrame

from dishlake.errors import ReconciliationError
from dishlake.operators.dealing import repartition_by_group
from dishlake.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024**2


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Rewrite the date partitions that have more files than their size requires, and return their names.

    Each new file is written once, by its own task. Old files are deleted only after the row count of
    every partition has been verified. Rerunning completes an interrupted compaction.
    """
    table.recover()
    partition_name = table.partition_name()
    fragmented = {
        stats.name: stats
        for stats in table.layout().withColumn("name", partition_name).collect()
        if stats.files > ceil(stats.bytes / target_bytes)
    }
    file_counts = {
        key: ceil(stats.bytes / target_bytes) for key, stats in fragmented.items()
    }

    def verify_row_counts(staged: DataFrame) -> None:
        row_counts = dict(staged.groupBy(partition_name).count().collect())
        mismatched = [
            key
            for key, stats in fragmented.items()
            if row_counts.get(key) != stats.row_count
        ]
        if mismatched:
            raise ReconciliationError(
                f"compaction would change the row count of {mismatched}"
            )

    table.rewrite(
        sorted(fragmented),
        lambda df: df,
        verify=verify_row_counts,
        arrange=lambda df: repartition_by_group(df, partition_name, file_counts),
    )
    log.info(
        "compacted %d days of %s into %d files",
        len(file_counts),
        table.path,
        sum(file_counts.values()),
    )
    return sorted(fragmented)
