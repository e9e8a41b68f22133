"""Ridge regression on two crossed factors, each with any number of levels.

The first factor's effects have a closed form given the second's, so they are eliminated. The reduced
system is solved by conjugate gradients with a diagonal preconditioner. All vectors are DataFrames;
only a few inner products per iteration are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishlake.operators.joins import lookup_join
from dishlake.sources.scratch import cached, materialize, materialize_with_metrics


@dataclass(frozen=True)
class TwoWayRidge:
    """Minimizes the squared errors of ``first + second`` plus ``penalty`` times the squared effects.

    The input is a table of cells: one row per pair of levels, with the ``count`` of its observations
    and the ``total`` of their centred values. ``second`` should be the factor with fewer levels.
    """

    first: Sequence[str]
    second: Sequence[str]
    penalty: float
    tolerance: float = 1e-9
    most_iterations: int = 1_000

    def first_effects(self, cells: DataFrame) -> DataFrame:
        """Return the ``count``, ``total`` and fitted ``effect`` for each level of the first factor."""
        cells = cells.select(*self.first, *self.second, "count", "total")
        # Caching this partitioning avoids reshuffling the cells as long as the vectors can be broadcast.
        with cached(
            cells.repartition(*self.first).sortWithinPartitions(*self.first)
        ) as partitioned_cells:
            second_effects = self._solve(partitioned_cells)
        residual_sum = F.sum(F.col("total") - F.col("count") * F.col("solution"))
        return (
            lookup_join(cells, second_effects, self.second)
            .groupBy(*self.first)
            .agg(
                F.sum("count").alias("count"),
                F.sum("total").alias("total"),
                (residual_sum / (F.sum("count") + self.penalty)).alias("effect"),
            )
        )

    def _solve(self, cells: DataFrame) -> DataFrame:
        residual = F.col("residual")
        direction = F.col("direction")
        matvec = F.col("image")
        diagonal = F.col("diagonal")
        state = materialize(
            cells.withColumn("total", self._left_by_first(F.col("total")))
            .groupBy(*self.second)
            .agg(
                F.sum("total").alias("residual"),
                (F.sum("count") + self.penalty).alias("diagonal"),
            )
            .withColumns({"solution": F.lit(0.0), "direction": residual / diagonal})
        )
        threshold = None
        for _ in range(self.most_iterations):
            state, dot_products = materialize_with_metrics(
                self._with_image(cells, state),
                curvature=F.sum(direction * matvec),
                size=F.sum(residual * residual / diagonal),
                overlap=F.sum(residual * matvec / diagonal),
                image_size=F.sum(matvec * matvec / diagonal),
            )
            if not dot_products["size"]:
                return state.select(*self.second, "solution")
            threshold = threshold or dot_products["size"] * self.tolerance**2
            step = dot_products["size"] / dot_products["curvature"]
            # Derive the next residual's squared norm from the same pass to save a job per iteration.
            next_norm_sq = (
                dot_products["size"]
                - 2 * step * dot_products["overlap"]
                + step**2 * dot_products["image_size"]
            )
            state = state.withColumns(
                {
                    "solution": F.col("solution") + step * direction,
                    "residual": residual - step * matvec,
                }
            )
            if next_norm_sq <= threshold:
                return state.select(*self.second, "solution")
            next_direction = (
                residual / diagonal + next_norm_sq / dot_products["size"] * direction
            )
            state = state.withColumn("direction", next_direction).drop("image")
        raise RuntimeError(
            f"the effects did not settle in {self.most_iterations} iterations"
        )

    def _with_image(self, cells: DataFrame, state: DataFrame) -> DataFrame:
        """Add ``image``, the product of the reduced system's matrix and ``direction``."""
        joined = lookup_join(
            cells, state.select(*self.second, "direction"), self.second
        )
        contributions = joined.select(
            *self.second,
            self._left_by_first(F.col("count") * F.col("direction")).alias("image"),
        )
        state = state.withColumn("image", self.penalty * F.col("direction"))
        return (
            state.unionByName(contributions, allowMissingColumns=True)
            .groupBy(*self.second)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in state.columns
                    if name not in self.second
                )
            )
        )

    def _left_by_first(self, total: Column) -> Column:
        """Return the residual of each cell's ``total`` after subtracting the first factor's effect."""
        level_window = Window.partitionBy(*self.first)
        effect = F.sum(total).over(level_window) / (
            F.sum("count").over(level_window) + self.penalty
        )
        return total - F.col("count") * effect
