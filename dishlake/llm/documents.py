"""Shared helpers for document tables with an integer ``doc_id`` and a ``text`` column.

Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Null IDs sort last.
Rows with the same ID but different text are distinct documents. Other columns are ignored and may
have any name; operators that return input rows pass them through unchanged.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.sources.scratch import materialize_with_metrics
from dishlake.sources.shipping import ship_package

KEY_COLUMNS = ["doc_key", "variant"]
KEY_DDL = "doc_key long, variant long"
MAX_BROADCAST_ROWS = 250_000

_NULL_ID_SENTINEL = 2**63 - 1


def sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def sortable_id() -> Column:
    """Return ``doc_id``, replacing nulls with a sentinel that sorts last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ID string modulo ``num_folds`` equals ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


class Documents:
    """A document table with a composite key for joining results back to its rows.

    The join key is ``doc_key`` (the ID) and ``variant`` (a hash of the text and ``extra_key_columns``).
    When IDs are unique, the hash is replaced by a constant zero, which adds almost no shuffle cost.
    """

    def __init__(self, table: DataFrame, *extra_key_columns: str):
        ship_package(table.sparkSession)
        self.spark = table.sparkSession
        self._table, self._also = table, extra_key_columns

    @cached_property
    def ids_repeat(self) -> bool:
        """Whether the table contains duplicate IDs."""
        return (
            not self._table.groupBy(sortable_id())
            .count()
            .filter(F.col("count") > 1)
            .isEmpty()
        )

    @cached_property
    def rows(self) -> DataFrame:
        """All rows with the key columns, ``doc_id``, ``text`` and a ``row`` struct of the original columns."""
        variant = (
            F.xxhash64(sanitized_text(), *self._also)
            if self.ids_repeat
            else F.lit(0).cast("long")
        )
        return self._table.select(
            sortable_id().alias("doc_key"),
            variant.alias("variant"),
            F.col("doc_id").cast("long").alias("doc_id"),
            sanitized_text().alias("text"),
            F.struct("*").alias("row"),
        )

    @property
    def texts(self) -> DataFrame:
        """The key and text of each document, deduplicated by key."""
        texts_df = self.rows.select(*KEY_COLUMNS, "text")
        return texts_df.dropDuplicates(KEY_COLUMNS) if self.ids_repeat else texts_df

    def keep(self, results_df: DataFrame) -> DataFrame:
        """Return the rows whose key is marked ``kept``, deduplicated by key. ``results_df`` must cover every row."""
        if not self.ids_repeat:
            dropped_df = results_df.filter(~F.col("kept")).select(*KEY_COLUMNS)
            return join_document_results(
                self.rows, dropped_df, KEY_COLUMNS, "left_anti"
            ).select("row.*")
        retained_df = results_df.filter("kept").select(*KEY_COLUMNS)
        return (
            join_document_results(self.rows, retained_df, KEY_COLUMNS, "left_semi")
            .dropDuplicates(KEY_COLUMNS)
            .select("row.*")
        )


def join_document_results(
    docs_df: DataFrame, results_df: DataFrame, on: list[str] | str, how: str = "inner"
) -> DataFrame:
    """Join narrow per-document results, broadcasting them when small enough to avoid shuffling ``docs_df``."""
    results_df, metrics = materialize_with_metrics(results_df, rows=F.count("*"))
    return docs_df.join(
        (
            F.broadcast(results_df)
            if metrics["rows"] <= MAX_BROADCAST_ROWS
            else results_df
        ),
        on,
        how,
    )
