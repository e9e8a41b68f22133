"""Predict an order's delivery time at the moment it is placed."""

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake.functions.orders import (
    LATE_AFTER_MINS,
    delivery_minutes,
    has_plausible_delivery_time,
)
from dishlake.functions.times import weekday_and_hour
from dishlake.operators.joins import lookup_join
from dishlake.sources.scratch import materialize, store

# Groups that get their own intercept and slope corrections, in fitting order.
_FEATURE_GROUPS = {
    "city": ["city"],
    "time": ["day_of_week", "hour_of_day"],
    "restaurant": ["restaurant_id"],
}
# Shrinkage priors: a group needs about this many orders for its own intercept or slope to get half weight.
_LEVEL_PRIOR, _SLOPE_PRIOR = 5, 300
_MAX_DISTANCE_KM = 50
_MIN_DELIVERY_MINS = 1.0
_ROUNDING_TOLERANCE = 1e-9
# Count and total minutes of timed deliveries, then the count and four regression sums of those with a distance.
_SUM_COLUMNS = ("timed", "mins", "measured", "km", "km_km", "km_mins", "measured_mins")


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Linear regression of delivery minutes on distance, corrected per city, hour of the week and restaurant.

    Each correction is a linear fit to the residuals of the previous stages, shrunk towards zero
    for small groups. Corrections are tables joined to the orders, so the model scales to any number
    of restaurants, and an unseen or null key gets no correction.
    """

    overall: dict[str, float]
    corrections: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(cls, deliveries: DataFrame, model_dir: str) -> "DeliveryTimeModel":
        """Fit the model on the ``deliveries`` with a plausible delivery time and save it to ``model_dir``."""
        return cls.fit_totals(aggregate_training_stats(deliveries), model_dir)

    @classmethod
    def fit_totals(cls, stats: DataFrame, model_dir: str) -> "DeliveryTimeModel":
        """Like :meth:`fit`, but from the least-squares sufficient statistics of :func:`aggregate_training_stats`."""
        n_timed, mins, n_with_distance, km, km_squared, km_mins, mins_with_distance = (
            map(F.col, _SUM_COLUMNS)
        )
        stats = stats.filter(n_timed > 0)
        mean_km = F.try_divide(F.sum(km), F.sum(n_with_distance))
        sum_sq_deviations = F.sum(km_squared) - mean_km * F.sum(km)
        slope = (
            F.sum(km_mins) - mean_km * F.sum(mins_with_distance)
        ) / sum_sq_deviations
        overall = stats.agg(
            F.coalesce(F.sum(mins) / F.sum(n_timed), F.lit(LATE_AFTER_MINS)).alias(
                "mean_mins"
            ),
            F.zeroifnull(mean_km).alias("mean_km"),
            F.when(sum_sq_deviations > _ROUNDING_TOLERANCE * F.sum(km_squared), slope)
            .otherwise(0)
            .alias("mins_per_km"),
        )
        model = cls(store(overall, f"{model_dir}/overall").first().asDict())

        centre = model.overall["mean_km"]
        intercept = F.col("_line_level")
        slope = F.col("_line_slope")
        centred_km = km - centre * n_with_distance
        centred_km_squared = km_squared - 2 * centre * km + centre**2 * n_with_distance
        residual = mins - intercept * n_timed - slope * centred_km
        residual_cross_product = (
            km_mins
            - centre * mins_with_distance
            - intercept * centred_km
            - slope * centred_km_squared
        )
        for name, keys in _FEATURE_GROUPS.items():
            coefficients = (
                model._with_line(stats)
                .groupBy(*keys)
                .agg(
                    (F.sum(residual) / (F.sum(n_timed) + _LEVEL_PRIOR)).alias("_level"),
                    (
                        F.sum(residual_cross_product)
                        / (F.sum(centred_km_squared) + _SLOPE_PRIOR)
                    ).alias("_slope"),
                )
            )
            stored = store(coefficients, f"{model_dir}/{name}")
            model = replace(model, corrections={**model.corrections, name: stored})
        return model

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DeliveryTimeModel":
        """Load the model saved in ``model_dir``."""
        overall = spark.read.parquet(f"{model_dir}/overall").first().asDict()
        return cls(
            overall,
            {
                name: spark.read.parquet(f"{model_dir}/{name}")
                for name in _FEATURE_GROUPS
            },
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add a positive ``predicted_mins`` using only the restaurant, city, order time and distance."""
        centred_km = F.zeroifnull(_valid_distance_km() - self.overall["mean_km"])
        prediction = F.greatest(
            F.col("_line_level") + F.col("_line_slope") * centred_km,
            F.lit(_MIN_DELIVERY_MINS),
        )
        features = orders.select("*", *weekday_and_hour(F.col("order_ts")))
        return self._with_line(features).select(
            *orders.columns, prediction.alias("predicted_mins")
        )

    def _with_line(self, df: DataFrame) -> DataFrame:
        """Add each row's intercept and slope: the overall coefficients plus all matching group corrections."""
        base_coefficients = {
            "level": self.overall["mean_mins"],
            "slope": self.overall["mins_per_km"],
        }
        df = df.withColumns(
            {f"_line_{term}": F.lit(value) for term, value in base_coefficients.items()}
        )
        corrected = {
            f"_line_{term}": F.col(f"_line_{term}") + F.zeroifnull(f"_{term}")
            for term in base_coefficients
        }
        for name, coefficients in self.corrections.items():
            joined = lookup_join(df, coefficients, _FEATURE_GROUPS[name], salted=False)
            df = joined.withColumns(corrected).drop("_level", "_slope")
        return df


def aggregate_training_stats(
    deliveries: DataFrame, **extra_aggregates: Column
) -> DataFrame:
    """Compute the regression sums per city, hour of the week and restaurant in a single pass.

    The sums cover only deliveries with a plausible delivery time; ``extra_aggregates`` cover all deliveries.
    """
    mins, km = (
        F.when(has_plausible_delivery_time(), value)
        for value in (delivery_minutes(), _valid_distance_km())
    )
    mins_with_distance = F.when(km.isNotNull(), mins)
    sums = (
        F.count(mins),
        F.sum(mins),
        F.count(km),
        *map(F.sum, (km, km * km, km * mins, mins_with_distance)),
    )
    aggregates = dict(zip(_SUM_COLUMNS, map(F.zeroifnull, sums))) | extra_aggregates
    grouped = deliveries.groupBy(
        "city", "restaurant_id", *weekday_and_hour(F.col("order_ts"))
    )
    return materialize(
        grouped.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )


def _valid_distance_km() -> Column:
    """Return the delivery distance in km, or null if it is missing or out of range."""
    km = F.col("distance_m") / 1000
    return F.when(km.between(0, _MAX_DISTANCE_KM), km)
