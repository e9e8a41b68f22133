"""Incrementally load daily drops into silver and gold, preserving history."""

import logging
from dataclasses import dataclass
from datetime import date
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.operators.joins import lookup_join
from dishlake.plans import bronze
from dishlake.plans.bronze import Columns
from dishlake.plans.full_run import rebuild_layers
from dishlake.plans.gold import DEFAULT_RULES, Rules, refresh_days
from dishlake.plans.ledger import DropLedger, collect_drop_dates
from dishlake.plans.silver import enrich_orders, get_undeclared_columns
from dishlake.sources import files
from dishlake.sources.partitioned import PartitionedTable
from dishlake.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000


class LoadResult(NamedTuple):
    """The number of files and orders loaded, and the header names of the columns added to silver."""

    files: int
    orders: int
    columns: list[str]


@dataclass(frozen=True)
class DropLoader:
    """Loads each drop or file exactly once. Without ``gold``, only silver is maintained.

    A drop can contain late-arriving orders for earlier dates, so it cannot simply overwrite the
    partitions it touches. Its rows are appended to silver, and the affected gold partitions are then
    rebuilt from silver, each with its existing rules; ``rules`` applies only to new partitions.
    Orders that a correction has already upserted or deleted are skipped.
    """

    silver: PartitionedTable
    gold: PartitionedTable | None = None
    rules: Rules = DEFAULT_RULES

    @property
    def ledger(self) -> DropLedger:
        """The record of what has been loaded so far."""
        return DropLedger(self.silver)

    def load_history(self, orders: DataFrame, restaurants: DataFrame) -> None:
        """Rebuild both tables from scratch with a bulk load of historical drops."""
        rebuild_layers(orders, restaurants, self.silver, self.gold, self.rules)
        self.ledger.record(collect_drop_dates(orders))

    def load(
        self, orders: DataFrame, restaurants: DataFrame, drops: list[date]
    ) -> list[date]:
        """Load and return the ``drops`` not yet in the ledger. ``orders`` must contain each drop in full.

        The ledger is written last and the silver and gold writes are idempotent, so a retry
        completes a load that was interrupted at any point.
        """
        new_drops = sorted(set(drops) - self.ledger.loaded())
        if new_drops:
            self._add(
                orders.filter(F.col("drop_date").isin(new_drops)),
                restaurants,
                "drop_date",
                new_drops,
            )
            self.ledger.record(new_drops)
        log.info(
            "loaded %d of %d drops; any others were loaded before",
            len(new_drops),
            len(drops),
        )
        return new_drops

    def new_files(self, path: str | list[str]) -> DataFrame:
        """List the CSV files at ``path`` not yet in the ledger, with their ``drop_date``, without opening them."""
        listing = files.list_data_files(self.silver.spark, path).withColumn(
            "drop_date", bronze.parse_partition_date()
        )
        listing = listing.filter(
            ~F.col("drop_date").isin(self.ledger.loaded()).eqNullSafe(True)
        )
        return materialize(
            listing.join(self.ledger.files.read(), "file_path", "left_anti")
        )

    def load_files(
        self,
        pending_files: DataFrame,
        restaurants: DataFrame,
        columns: Columns = Columns.DECLARED,
    ) -> LoadResult:
        """Load the files from :meth:`new_files`, reading each once. Files must be immutable once landed.

        With ``Columns.ALL``, new columns are added to the silver schema; existing files are not
        rewritten and read as null for them. As with :meth:`load`, a retry completes an interrupted load.
        """
        columns_before = (
            get_undeclared_columns(self.silver.schema()) if self.silver.exists() else {}
        )
        file_iter = pending_files.toLocalIterator()
        file_count = 0
        order_count = 0
        while batch := list(islice(file_iter, FILES_PER_BATCH)):
            with scratch_scope(self.silver.spark):
                paths = [files.escape_glob(file.path) for file in batch]
                orders = bronze.load_orders(
                    self.silver.spark, paths, columns
                ).parsed_once()
                self._add(
                    orders.rows,
                    restaurants,
                    "file_path",
                    [file.file_path for file in batch],
                )
                self.ledger.record_files(orders)
            file_count = file_count + len(batch)
            order_count = order_count + orders.row_count
        columns_after = (
            get_undeclared_columns(self.silver.schema())
            if file_count
            else columns_before
        )
        result = LoadResult(
            file_count,
            order_count,
            [
                header
                for name, header in columns_after.items()
                if name not in columns_before
            ],
        )
        log.info("added to %s: %s", self.silver.path, result)
        return result

    def _add(
        self,
        orders: DataFrame,
        restaurants: DataFrame,
        source_column: str,
        source_values: list,
    ) -> None:
        if self.gold and self.gold.exists() and not self.silver.exists():
            raise FileNotFoundError(
                f"gold holds history, but there is no silver at {self.silver.path}"
            )
        if self.ledger.corrections.exists():
            corrected_ids = self.ledger.corrections.read().select("order_id")
            orders = lookup_join(orders, corrected_ids, ["order_id"], "left_anti")
        days = self.silver.append_once(
            enrich_orders(orders, restaurants), source_column, source_values
        )
        if self.gold:
            refresh_days(self.silver, self.gold, days, self.rules)
