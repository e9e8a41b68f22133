"""Sessionize each restaurant's late deliveries into incidents as orders arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.functions.orders import is_delivered, is_late
from dishlake.functions.times import day_literal, minutes, time_slot
from dishlake.operators.joins import lookup_join
from dishlake.sources.scratch import cached
from dishlake.streaming.job import StreamJob, merge_batch, create_empty_df


class LateIncidents(StreamJob):
    """Maintain ``runs``: sessions of late deliveries, each within ``gap_mins`` of the previous one.

    A run of two or more deliveries is an incident. Single deliveries are also stored, since a
    late-arriving record may extend them or merge two runs. Runs are partitioned by end date.
    """

    feed_schema = schemas.ORDERS_WITH_DROP_DATE

    def __init__(self, spark: SparkSession, folder: str, gap_mins: int = 30) -> None:
        super().__init__(spark, folder)
        self.gap_mins = gap_mins
        self.runs = self._table(
            "runs", self._runs_by_slot(create_empty_df(spark, self.feed_schema))
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        late_orders = stream_df.filter(is_delivered() & is_late()).dropna(
            subset=["restaurant_id", "delivered_ts"]
        )
        return late_orders.select("restaurant_id", "delivered_ts", "order_value")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._runs_by_slot(batch_df)) as new_runs:
            merge_batch(
                self.runs,
                new_runs,
                self._united,
                batch_id,
                lambda runs: self._near(runs, new_runs),
            )

    def result(self) -> DataFrame:
        return self.runs.read().filter(F.col("late_orders") >= 2).drop("dt")

    def _runs_by_slot(self, deliveries: DataFrame) -> DataFrame:
        """Pre-aggregate deliveries by ``gap_mins`` time slot, since those in one slot always share a run.

        This leaves only a few dozen rows per day to sort, even for the busiest restaurant.
        """
        return _merge_runs(
            deliveries.select(
                "restaurant_id",
                time_slot(F.col("delivered_ts"), self.gap_mins).alias("run"),
                F.col("delivered_ts").alias("first_ts"),
                F.col("delivered_ts").alias("last_ts"),
                F.lit(1).alias("late_orders"),
                F.col("order_value").cast("decimal(38,2)").alias("gmv"),
            )
        )

    def _united(self, runs: DataFrame) -> DataFrame:
        window = Window.partitionBy("restaurant_id").orderBy("first_ts", "last_ts")
        prev_end_ts = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_runs = runs.withColumn(
            "breaks", F.col("first_ts") > prev_end_ts + minutes(self.gap_mins)
        )
        return _merge_runs(
            flagged_runs.withColumn("run", F.count_if("breaks").over(window))
        )

    def _near(self, runs: DataFrame, new_runs: DataFrame) -> DataFrame:
        """Return stored runs within ``gap_mins`` of the time range of their restaurant's new deliveries."""
        time_ranges = new_runs.groupBy("restaurant_id").agg(
            (F.min("first_ts") - minutes(self.gap_mins)).alias("since"),
            (F.max("last_ts") + minutes(self.gap_mins)).alias("until"),
        )
        first_day = day_literal(time_ranges.agg(F.min("since").cast("date")).first()[0])
        candidates = lookup_join(
            runs.filter(F.col("dt") >= first_day),
            time_ranges,
            ["restaurant_id"],
            "inner",
        )
        return candidates.filter("last_ts >= since AND first_ts <= until")


def _merge_runs(partial_runs: DataFrame) -> DataFrame:
    return (
        partial_runs.groupBy("restaurant_id", "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("late_orders").alias("late_orders"),
            F.sum("gmv").alias("gmv"),
            F.max("last_ts").cast("date").alias("dt"),
        )
        .drop("run")
    )
