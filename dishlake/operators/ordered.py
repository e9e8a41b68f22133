"""Running sums, lag, lead and forward fill over groups of any size.

A regular window sorts each group in a single task. Here each group is split into ordered slices.
Each slice is aggregated to one row, those partial aggregates give the value each slice carries over
from the preceding ones, and the window is then evaluated within each slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishlake.operators.joins import salt_hash
from dishlake.sources.scratch import materialize

SLICE = "_slice"
ROWS_PER_SLICE = 50_000


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, nulls first.

    With no keys, all rows form one group. Call :meth:`sliced` on a DataFrame once, then chain the
    other methods on the result.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def sliced(self, df: DataFrame, by: Column | None = None) -> DataFrame:
        """Split the groups into ordered slices.

        ``by`` is an existing slice number that is non-decreasing in sort order, such as a time bucket,
        and adds no cost. Without it, groups are left unsliced if they are all small. Otherwise the
        rows are globally sorted and split every ``ROWS_PER_SLICE`` rows, even within ties.
        """
        if by is not None:
            return df.withColumn(SLICE, by)
        if self.keys and get_max_group_size(df, self.keys) <= ROWS_PER_SLICE:
            return df
        return self.sliced_by_range(df)

    def sliced_by_range(self, df: DataFrame) -> DataFrame:
        """Range-partition, sort and slice the rows, regardless of group size."""
        return materialize(
            df.withColumn("_tie", salt_hash(df))
            .repartitionByRange(*self.keys, *self.order, "_tie")
            .drop("_tie")
            .sortWithinPartitions(*self.keys, *self.order)
            .withColumn(
                SLICE, F.expr(f"monotonically_increasing_id() div {ROWS_PER_SLICE}")
            )
        )

    def with_running_sums(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the running sum of each value, including the current row."""
        return self._scan(df, F.sum, values, through=Window.currentRow)

    def with_previous(self, df: DataFrame, name: str, *columns: str) -> DataFrame:
        """Add a struct of the preceding row's order columns and ``columns``; null for the first row."""
        return self._scan(
            df, F.max, {name: F.struct(*self.order, *columns)}, through=-1
        )

    def with_next(self, df: DataFrame, name: str, *columns: str) -> DataFrame:
        """Add a struct of the following row's order columns and ``columns``; null for the last row."""
        row = F.struct(*self.order, *columns)
        return self._scan(df, F.min, {name: row}, through=-1, direction=F.desc)

    def with_latest(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """Add the last non-null ``column`` up to and including the current row (forward fill)."""
        row = F.when(F.col(column).isNotNull(), F.struct(*self.order, column))
        filled = self._scan(df, F.max, {name: row}, through=Window.currentRow)
        return filled.withColumn(name, F.col(name)[column])

    def _scan(
        self,
        df: DataFrame,
        agg_func: Callable[[str], Column],
        values: dict[str, Column],
        through: int,
        direction: Callable[[str], Column] = F.asc,
    ) -> DataFrame:
        """Aggregate ``values`` cumulatively per group. ``agg_func`` must also merge its partial results."""

        def build_running_aggs(
            partition_cols: list[str], sort_cols: list[Column], end: int
        ) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
            window = window.rowsBetween(Window.unboundedPreceding, end)
            return {name: agg_func(name).over(window) for name in values}

        values_df = df.withColumns(values)
        order = [direction(name) for name in self.order]
        if SLICE not in values_df.columns:
            return values_df.withColumns(
                build_running_aggs([*self.keys], order, through)
            )

        carryover_df = (
            values_df.groupBy(*self.keys, SLICE)
            .agg(*(agg_func(name).alias(name) for name in values))
            .withColumns(build_running_aggs([*self.keys], [direction(SLICE)], -1))
            .dropna("all", subset=list(values))
        )
        return (
            values_df.withColumn("_is_row", F.lit(True))
            .unionByName(carryover_df, allowMissingColumns=True)
            .withColumns(
                build_running_aggs(
                    [*self.keys, SLICE], [F.asc_nulls_first("_is_row"), *order], through
                )
            )
            .filter("_is_row")
            .drop("_is_row")
        )
