"""Predict at order time whether a delivery will be flagged late."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake.functions.orders import LATE_AFTER_MINS, is_late
from dishlake.models.delivery_time import DeliveryTimeModel, aggregate_training_stats
from dishlake.models.logistic import Logistic
from dishlake.operators.joins import lookup_join
from dishlake.sources.scratch import store

_FEATURES = ("_overrun", "_strictness")
# Pseudocount that shrinks strictness towards zero for restaurants with few late orders.
_LATE_ORDERS_PRIOR = 5


@dataclass(frozen=True)
class LateDeliveryModel:
    """Logistic regression on two features, overrun and strictness.

    Overrun is the log ratio of predicted to promised delivery time. Strictness is a restaurant's log
    ratio of orders flagged late to orders over the time limit, since flagging varies by restaurant.
    """

    times: DeliveryTimeModel
    strictness: DataFrame
    logistic: Logistic

    @classmethod
    def fit(cls, deliveries: DataFrame, model_dir: str) -> "LateDeliveryModel":
        """Train on historical ``deliveries`` and save the model to ``model_dir``."""
        totals = aggregate_training_stats(
            deliveries,
            flagged=F.count_if(is_late()),
            slow=F.count_if(is_late(LATE_AFTER_MINS)),
        )
        time_model = DeliveryTimeModel.fit_totals(totals, f"{model_dir}/times")
        flagged_count, slow_count = (
            F.sum(name) + _LATE_ORDERS_PRIOR for name in ("flagged", "slow")
        )
        strictness = store(
            totals.groupBy("restaurant_id").agg(
                F.log(flagged_count / slow_count).alias("_strictness")
            ),
            f"{model_dir}/strictness",
        )
        # Round the features so that the training rows aggregate into a small weighted table.
        train_df = _with_features(deliveries, time_model, strictness).select(
            *((F.rint(F.col(name) * 100) / 100).alias(name) for name in _FEATURES),
            is_late().cast("int").alias("late"),
        )
        return cls(
            time_model,
            strictness,
            Logistic.fit(train_df, _FEATURES, "late", f"{model_dir}/logistic"),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LateDeliveryModel":
        """Load the model from ``model_dir``."""
        return cls(
            DeliveryTimeModel.load(spark, f"{model_dir}/times"),
            spark.read.parquet(f"{model_dir}/strictness"),
            Logistic.load(f"{model_dir}/logistic", _FEATURES),
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``late_probability``, using only features available at order time."""
        probability = self.logistic.probability().alias("late_probability")
        return _with_features(orders, self.times, self.strictness).select(
            *orders.columns, probability
        )


def _with_features(
    orders: DataFrame, time_model: DeliveryTimeModel, strictness: DataFrame
) -> DataFrame:
    return lookup_join(
        time_model.predict(orders), strictness, ["restaurant_id"], salted=False
    ).withColumns(
        {
            "_overrun": F.log(F.col("predicted_mins") / LATE_AFTER_MINS),
            "_strictness": F.zeroifnull("_strictness"),
        }
    )
