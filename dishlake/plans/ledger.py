"""Track the drops and files loaded into silver and gold, and the order corrections applied."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame

from dishlake.plans.bronze import Loaded
from dishlake.sources.partitioned import PartitionedTable, MetadataTable


def collect_drop_dates(df: DataFrame) -> list[date]:
    """Return the distinct drop dates in ``df``, oldest first. One row per date is safe to collect."""
    return sorted(
        day for (day,) in df.select("drop_date").dropna().distinct().collect()
    )


@dataclass(frozen=True)
class DropLedger:
    """Ingestion ledger stored inside ``silver``, so overwriting that table resets it."""

    silver: PartitionedTable

    def loaded(self) -> set[date]:
        """Return the drops loaded into both tables as a whole, rather than file by file."""
        entries = self.silver.journal("drops").finished().values()
        return {
            date.fromisoformat(drop) for entry in entries for drop in entry["drops"]
        }

    def record(self, drops: Iterable[date]) -> None:
        """Mark ``drops`` as loaded into both tables."""
        self.silver.journal("drops").record(
            uuid4().hex, drops=[drop.isoformat() for drop in drops]
        )

    def record_files(self, orders: Loaded) -> None:
        """Mark the files of ``orders`` as loaded into both tables, recording quarantined files separately."""
        if orders.set_aside is not None:
            self.set_aside.add(orders.set_aside)
        self.files.add(orders.files)

    @property
    def files(self) -> MetadataTable:
        """The CSV files loaded into both tables."""
        return self.silver.side_table("files", {"file_path": "string"})

    @property
    def set_aside(self) -> MetadataTable:
        """The quarantined CSV files, each with the reason it could not be loaded."""
        return self.silver.side_table(
            "set_aside", {"file_path": "string", "reason": "string"}
        )

    @property
    def corrections(self) -> MetadataTable:
        """The correction log entries that have upserted or deleted an order."""
        schema = {
            "order_id": "bigint",
            "corrected_ts": "timestamp_ntz",
            "correction_id": "bigint",
        }
        return self.silver.side_table("corrections", schema)
