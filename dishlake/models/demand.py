"""Forecast each city's daily deliveries one week ahead."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 7
BASELINE_DAYS = 28
SEASONALITY_WEEKS = 8
_MAX_WEEKLY_GROWTH = 0.1


def forecast_week(
    volumes: DataFrame, start_date: date, seasonality_weeks: int = SEASONALITY_WEEKS
) -> DataFrame:
    """Forecast the seven days from ``start_date`` for every city with deliveries before that date.

    ``volumes`` holds the ``orders`` per city and day. A single city's series is too noisy to show a
    pattern, so weekly seasonality and trend are pooled across cities and scaled by each city's
    recent volume. ``baseline_orders`` is the city's simple 28-day mean, and ``actual_orders`` is the
    observed volume on the forecast day, which is never used as a model input. Seasonality and trend
    are estimated over the last ``seasonality_weeks`` weeks, with a minimum of four.
    """
    history_days = max(7 * seasonality_weeks, BASELINE_DAYS)
    volumes = volumes.withColumn("offset", F.datediff("dt", F.lit(start_date)))
    offset = F.col("offset")
    daily_totals = dict(
        volumes.filter(offset.between(-history_days, -1))
        .groupBy(offset)
        .sum("orders")
        .collect()
    )
    factors = _daily_factors(
        np.array([daily_totals.get(day, 0) for day in range(-history_days, 0)])
    )

    def sum_orders(start_offset: int, end_offset: int) -> Column:
        return F.sum(
            F.when(offset.between(start_offset, end_offset), F.col("orders")).otherwise(
                0
            )
        )

    city_stats = volumes.groupBy("city").agg(
        F.min(offset).alias("first_offset"),
        (sum_orders(-BASELINE_DAYS, -1) / BASELINE_DAYS).alias("baseline_orders"),
        F.array(*(sum_orders(day, day) for day in range(HORIZON_DAYS))).alias(
            "actuals"
        ),
    )
    return (
        city_stats.filter(F.col("first_offset") < 0)
        .select("*", F.posexplode("actuals").alias("offset", "actual_orders"))
        .select(
            "city",
            F.date_add(F.lit(start_date), offset).alias("dt"),
            "actual_orders",
            "baseline_orders",
            (F.col("baseline_orders") * F.lit(factors)[offset]).alias(
                "forecast_orders"
            ),
        )
    )


def _daily_factors(history: np.ndarray) -> list[float]:
    """Return the baseline multiplier for each forecast day, given whole weeks of daily totals."""
    weeks = history.reshape(-1, 7)
    weekly_totals = weeks.sum(axis=1)
    active_weeks = np.flatnonzero(weekly_totals)
    if not history[-BASELINE_DAYS:].any():
        return [1.0] * HORIZON_DAYS
    seasonality = weeks.sum(axis=0) / weekly_totals.sum()
    # Medians make the trend robust to outlier weeks, such as those with an outage or a promotion.
    log_growth_rates = np.diff(np.log(weekly_totals[active_weeks])) / np.diff(
        active_weeks
    )
    growth = np.median(log_growth_rates) if log_growth_rates.size else 0.0
    growth = np.clip(growth, -_MAX_WEEKLY_GROWTH, _MAX_WEEKLY_GROWTH)
    recent_weeks = active_weeks[-BASELINE_DAYS // 7 :]
    next_week_total = np.median(
        weekly_totals[recent_weeks] * np.exp(growth * (len(weeks) - recent_weeks))
    )
    return (seasonality * next_week_total / history[-BASELINE_DAYS:].mean()).tolist()
