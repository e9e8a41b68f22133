"""Analytics query entry points that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from dishlake.analytics import customers, demand, lateness, rankings, stages, trends
from dishlake.functions.numbers import money_as_double
from dishlake.plans.gold import GOLD_KEY, aggregate_gold_totals
from dishlake.sources.inputs import Inputs
from dishlake.sources.scratch import materialize


def daily_gmv_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all gold rows by GMV within each day."""
    inputs = Inputs(spark, data_dir)
    gold = materialize(
        aggregate_gold_totals(inputs.orders, inputs.restaurants).select(
            *GOLD_KEY, "gmv"
        )
    )
    return money_as_double(rankings.with_daily_rank(gold))


def restaurant_gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all restaurants by GMV, with their cumulative share of total GMV."""
    return money_as_double(rankings.gmv_concentration(Inputs(spark, data_dir).orders))


def month_city_cuisine_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and subtotals for every combination of month, city and cuisine."""
    inputs = Inputs(spark, data_dir)
    return money_as_double(trends.sales_cube(inputs.orders, inputs.restaurants))


def restaurant_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day orders, GMV, delivery time and late rate per restaurant."""
    return money_as_double(trends.rolling_totals(Inputs(spark, data_dir).orders))


def city_cuisine_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly GMV, market share and growth per city and cuisine."""
    inputs = Inputs(spark, data_dir)
    return money_as_double(
        trends.weekly_cuisine_trend(inputs.orders, inputs.restaurants)
    )


def restaurant_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly restaurant retention by first-delivery cohort."""
    return trends.cohort_retention(Inputs(spark, data_dir).orders)


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand, delivered share and late rate by city, weekday and hour."""
    return money_as_double(demand.hourly_profile(Inputs(spark, data_dir).orders))


def peak_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent open orders per city and day."""
    return demand.peak_open_orders(Inputs(spark, data_dir).orders)


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail delivery times per restaurant."""
    return lateness.exact_percentiles(Inputs(spark, data_dir).orders)


def late_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants with a late rate of at least 0.25 for three or more consecutive days."""
    return lateness.find_late_streaks(Inputs(spark, data_dir).orders)


def kitchen_load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late rate and delivery time by the kitchen's order count in the previous 30 minutes."""
    return lateness.lateness_by_load(Inputs(spark, data_dir).orders)


def late_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most general city, cuisine, weekday and hour segments with unusually high late rates."""
    inputs = Inputs(spark, data_dir)
    return lateness.find_late_hotspots(inputs.orders, inputs.restaurants)


def order_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average accept, prepare and ride durations per city to locate delays."""
    return stages.stage_times(Inputs(spark, data_dir).status_events)


def late_delivery_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often customers reorder within a week after late and on-time deliveries."""
    return customers.return_rate_by_lateness(Inputs(spark, data_dir).orders)
