"""Entry points that train and evaluate each model on a directory of input tables.

Models and predictions are saved to a new directory under the checkpoint directory, and holdout
metrics are logged.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake.functions.orders import (
    delivery_minutes,
    is_delivered,
    is_late,
    has_plausible_delivery_time,
)
from dishlake.models import cuisine, demand, dropout
from dishlake.models.adjusted_times import adjusted_times
from dishlake.models.delivery_time import DeliveryTimeModel
from dishlake.models.evaluation import (
    compute_mean_absolute_errors,
    get_holdout_start_date,
    split_holdout,
    compute_classification_metrics,
)
from dishlake.models.late_delivery import LateDeliveryModel
from dishlake.models.segments import segment_restaurants
from dishlake.operators.totals import (
    aggregate_daily_city_volumes,
    aggregate_restaurant_daily_totals,
)
from dishlake.sources.inputs import Inputs
from dishlake.sources.scratch import materialize, new_output_path, store

log = logging.getLogger(__name__)

_HOLDOUT_DAYS = 14
_ORDER_COLUMNS = ("order_id", "restaurant_id", "order_ts")


def adjusted_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurant delivery times adjusted for city and day effects."""
    return adjusted_times(Inputs(spark, data_dir).orders)


def restaurant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants into five segments by order volume, average order value and late rate."""
    return segment_restaurants(
        Inputs(spark, data_dir).orders, new_output_path(spark, "segments")
    )


def late_delivery_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the late probability of each delivery in the last two weeks, training on earlier data."""
    output_dir = new_output_path(spark, "late-delivery")
    deliveries = Inputs(spark, data_dir).orders.filter(is_delivered())
    train_df, holdout_df = split_holdout(deliveries, _HOLDOUT_DAYS)
    model = LateDeliveryModel.fit(train_df, f"{output_dir}/model")
    scored = model.predict(holdout_df).select(
        *_ORDER_COLUMNS, is_late().cast("int").alias("is_late"), "late_probability"
    )
    scored = store(scored, f"{output_dir}/held_back")
    log.info(
        "late deliveries, held back: %s",
        compute_classification_metrics(scored, "is_late", "late_probability"),
    )
    return scored


def delivery_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delivery times in minutes for the last two weeks, training on earlier data."""
    output_dir = new_output_path(spark, "delivery-time")
    deliveries = Inputs(spark, data_dir).orders.filter(
        is_delivered() & has_plausible_delivery_time()
    )
    train_df, holdout_df = split_holdout(deliveries, _HOLDOUT_DAYS)
    model = DeliveryTimeModel.fit(train_df, f"{output_dir}/model")
    scored = model.predict(holdout_df).select(
        *_ORDER_COLUMNS, delivery_minutes().alias("actual_mins"), "predicted_mins"
    )
    scored = store(scored, f"{output_dir}/held_back")
    errors = compute_mean_absolute_errors(
        scored,
        "actual_mins",
        model=F.col("predicted_mins"),
        mean=F.lit(model.overall["mean_mins"]),
    )
    log.info("delivery minutes, mean absolute error held back: %s", errors)
    return scored


def city_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's daily deliveries for the latest week from the preceding weeks."""
    volumes = materialize(aggregate_daily_city_volumes(Inputs(spark, data_dir).orders))
    start_date = get_holdout_start_date(volumes, F.col("dt"), demand.HORIZON_DAYS)
    forecast = store(
        demand.forecast_week(volumes, start_date), new_output_path(spark, "forecast")
    )
    errors = compute_mean_absolute_errors(
        forecast,
        "actual_orders",
        model=F.col("forecast_orders"),
        baseline=F.col("baseline_orders"),
    )
    log.info("daily deliveries, mean absolute error held back: %s", errors)
    return forecast


def cuisine_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cuisines from restaurant names, and save the restaurants with missing cuisines imputed.

    Labelled restaurants whose id is divisible by five are held out to measure accuracy.
    """
    output_dir = new_output_path(spark, "cuisines")
    restaurants = Inputs(spark, data_dir).restaurants
    is_holdout = F.col("known_cuisine").isNotNull() & (F.col("restaurant_id") % 5 == 0)
    names = materialize(
        cuisine.labelled_names(restaurants).withColumn("held_back", is_holdout)
    )
    scored = cuisine.with_predicted_cuisine(names, names.filter(~F.col("held_back")))
    scored = store(scored, f"{output_dir}/predictions")
    store(
        cuisine.impute_missing_cuisines(restaurants, scored),
        f"{output_dir}/restaurants",
    )
    is_correct = (F.col("predicted_cuisine") == F.col("known_cuisine")).cast("int")
    log.info(
        "cuisines, accuracy held back: %s",
        scored.filter("held_back").agg(F.avg(is_correct)).first()[0],
    )
    return scored


def restaurant_dropout_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active restaurant's probability of having no deliveries in the last two weeks.

    Predictions use only data from before that period.
    """
    output_dir = new_output_path(spark, "dropout")
    totals = aggregate_restaurant_daily_totals(Inputs(spark, data_dir).orders)
    daily_orders = materialize(totals.select("restaurant_id", "dt", "orders_delivered"))
    cutoff = get_holdout_start_date(daily_orders, F.col("dt"), dropout.HORIZON_DAYS)
    model = dropout.DropoutModel.fit(daily_orders, cutoff, f"{output_dir}/model")
    scored = store(model.predict(daily_orders, cutoff), f"{output_dir}/held_back")
    log.info(
        "dropouts, held back: %s",
        compute_classification_metrics(scored, "dropped_out", "dropout_probability"),
    )
    return scored
