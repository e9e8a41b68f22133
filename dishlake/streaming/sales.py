"""Live sales metrics from the order stream. Late-arriving orders update the totals for their order date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.functions.orders import order_day
from dishlake.operators.totals import aggregate_delivery_totals, roll_up
from dishlake.plans.gold import (
    GOLD_KEY,
    aggregate_gold_totals,
    compute_metrics_from_totals,
)
from dishlake.sources.scratch import cached
from dishlake.streaming.job import StreamJob, merge_batch, create_empty_df

# Updating a mean incrementally requires its count and sum, so the live gold table also stores both.
_MEAN_COMPONENT_COLUMNS = ("timed_orders", "delivery_seconds")


class LiveGold(StreamJob):
    """Incrementally update ``gold`` to match a batch run over all orders received so far."""

    feed_schema = schemas.ORDERS_WITH_DROP_DATE

    def __init__(
        self, spark: SparkSession, folder: str, restaurants: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.restaurants = restaurants
        self.gold = self._table(
            "gold", self._metrics(create_empty_df(spark, self.feed_schema))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_metrics(df: DataFrame) -> DataFrame:
            return compute_metrics_from_totals(
                roll_up(df, *GOLD_KEY), *_MEAN_COMPONENT_COLUMNS
            )

        with cached(self._metrics(batch_df)) as changes:
            merge_batch(self.gold, changes, merge_metrics, batch_id)

    def result(self) -> DataFrame:
        return self.gold.read().drop(*_MEAN_COMPONENT_COLUMNS)

    def _metrics(self, orders: DataFrame) -> DataFrame:
        return compute_metrics_from_totals(
            aggregate_gold_totals(orders, self.restaurants), *_MEAN_COMPONENT_COLUMNS
        )


class CityLeaderboard(StreamJob):
    """Maintain ``leaderboard``: the top restaurants by GMV per city and day, including ties.

    A refund can demote a top restaurant and promote any other, so ``totals`` covers every restaurant.
    """

    feed_schema = schemas.ORDERS_WITH_DROP_DATE
    _ENTRY = ("dt", "city", "restaurant_id")

    def __init__(self, spark: SparkSession, folder: str, top_n: int = 5) -> None:
        super().__init__(spark, folder)
        self.places = top_n
        totals = self._totals(create_empty_df(spark, self.feed_schema))
        self.totals = self._table("totals", totals)
        self.leaderboard = self._table("leaderboard", self._leaders(totals))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(
            subset=["restaurant_id", "city", "order_ts", "order_value"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self._totals(batch_df)) as changes:
            days = merge_batch(
                self.totals, changes, lambda df: roll_up(df, *self._ENTRY), batch_id
            )
        self.leaderboard.replace(days, self._leaders(self.totals.read(days)))

    def result(self) -> DataFrame:
        return self.leaderboard.read()

    def _totals(self, orders: DataFrame) -> DataFrame:
        return aggregate_delivery_totals(
            orders, order_day(), "city", "restaurant_id"
        ).select(*self._ENTRY, "gmv")

    def _leaders(self, totals: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy("dt", "city").orderBy(F.desc("gmv")))
        top_restaurants = totals.withColumn("rank", rank).filter(
            F.col("rank") <= self.places
        )
        return top_restaurants.withColumn("rank", F.col("rank").cast("bigint"))
