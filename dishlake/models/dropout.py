"""Predict restaurant churn: which active restaurants are about to stop delivering."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.models.logistic import Logistic

LOOKBACK_DAYS = 28
HORIZON_DAYS = 14

# Lookback windows, in days before the cutoff, whose order volumes are used to detect a decline.
_LOOKBACK_WINDOWS = {
    "last_days": (1, 3),
    "rest_of_week": (4, 7),
    "week_before": (8, 14),
    "earlier": (15, 28),
}
_FEATURES = (*_LOOKBACK_WINDOWS, "silence", "missed_orders")


def build_feature_snapshots(daily_orders: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build point-in-time features per cutoff for each restaurant with deliveries in the lookback period.

    ``daily_orders`` holds the ``orders_delivered`` per restaurant and day. Features use only dates before
    the cutoff, and the ``dropped_out`` label uses only the horizon starting on it.
    """
    age = F.col("age")

    def sum_orders(min_age: int, max_age: int) -> Column:
        return F.sum(
            F.when(age.between(min_age, max_age), F.col("orders_delivered")).otherwise(
                0
            )
        )

    recent_orders = sum_orders(1, LOOKBACK_DAYS)
    inactive_days = F.min(F.when(age > 0, age)) - 1
    return (
        daily_orders.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .withColumn("age", F.datediff("cutoff", "dt"))
        .filter(age.between(1 - HORIZON_DAYS, LOOKBACK_DAYS))
        .groupBy("restaurant_id", "cutoff")
        .agg(
            recent_orders.alias("recent_orders"),
            (F.min(age) > 0).cast("int").alias("dropped_out"),
            *(
                F.log1p(sum_orders(*window)).alias(name)
                for name, window in _LOOKBACK_WINDOWS.items()
            ),
            F.log1p(inactive_days).alias("silence"),
            F.log1p(inactive_days * recent_orders / LOOKBACK_DAYS).alias(
                "missed_orders"
            ),
        )
        .filter(F.col("recent_orders") > 0)
    )


@dataclass(frozen=True)
class DropoutModel:
    """Logistic regression on a restaurant's order volume trend and the time since its last delivery."""

    logistic: Logistic

    @classmethod
    def fit(
        cls, daily_orders: DataFrame, as_of_date: date, path: str, num_weeks: int = 4
    ) -> "DropoutModel":
        """Fit the model on weekly cutoffs whose labels were all known before ``as_of_date``."""
        cutoffs = [
            as_of_date - timedelta(HORIZON_DAYS, weeks=week)
            for week in range(num_weeks)
        ]
        examples = build_feature_snapshots(
            daily_orders.filter(F.col("dt") < as_of_date), cutoffs
        )
        return cls(Logistic.fit(examples, _FEATURES, "dropped_out", path))

    @classmethod
    def load(cls, path: str) -> "DropoutModel":
        """Load the model saved at ``path``."""
        return cls(Logistic.load(path, _FEATURES))

    def predict(self, daily_orders: DataFrame, cutoff: date) -> DataFrame:
        """Return each active restaurant's dropout probability and actual outcome for the horizon from ``cutoff``."""
        probability = self.logistic.probability().alias("dropout_probability")
        return build_feature_snapshots(daily_orders, [cutoff]).select(
            "restaurant_id", "recent_orders", "dropped_out", probability
        )
