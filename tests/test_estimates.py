"""Check that approximate queries stay within their error bounds of the exact results."""

from datetime import date
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from dishlake.definitions import get_sql_definition
from dishlake.estimates import active_counts, queries
from dishlake.estimates.sampling import audit_sample
from dishlake.estimates.sketches import busiest_restaurants
from dishlake.sources.inputs import Inputs
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(sql, data_dir):
    """Run ``sql`` against the ``deliveries`` view and return rows keyed by their first two columns."""
    rows = collect_rows(
        run_sql(
            f"WITH deliveries AS ({get_sql_definition('deliveries')}) {sql}", data_dir
        )
    )
    return {row[:2]: row[2:] for row in rows}


def test_active_counts_are_within_five_percent(spark, data_dir):
    exact = query_exact_results(
        """SELECT a.city, a.dt, count(*), count(DISTINCT restaurant_id), count(DISTINCT customer_id)
           FROM (SELECT DISTINCT city, dt FROM deliveries) a JOIN deliveries d
             ON d.city IS NOT DISTINCT FROM a.city AND d.dt BETWEEN a.dt - 27 AND a.dt
           GROUP BY ALL""",
        data_dir,
    )
    estimates = collect_rows(queries.approx_active_counts(spark, data_dir))
    assert len(estimates) == len(exact)
    for city, day, order_count, *approx_counts in estimates:
        exact_order_count, *exact_counts = exact[city, day]
        assert order_count == exact_order_count
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_daily_sketches_support_arbitrary_date_ranges(awkward):
    start, end = date(2026, 2, 15), date(2026, 3, 2)
    deliveries = awkward.orders.filter("status = 'DELIVERED'").filter(
        F.to_date("order_ts").between(start, end)
    )
    assert_same_rows(
        active_counts.estimate_active_between(
            active_counts.build_daily_sketches(awkward.orders), start, end
        ),
        deliveries.groupBy("city").agg(
            F.count("*"),
            F.count_distinct("restaurant_id"),
            F.count_distinct("customer_id"),
        ),
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = query_exact_results(
        """SELECT city, date_trunc('week', dt)::DATE, list(minutes ORDER BY minutes)
           FROM deliveries WHERE minutes IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimates = collect_rows(queries.approx_delivery_percentiles(spark, data_dir))
    assert len(estimates) == len(exact)
    for city, week, count, *percentiles in estimates:
        (minutes,) = exact[city, week]
        assert count == len(minutes) and percentiles == sorted(percentiles)
        for permille, value in zip((500, 900, 990), percentiles):
            low = floor((permille - 5) * count / 1000)
            high = ceil((permille + 5) * count / 1000)
            assert minutes[max(low, 1) - 1] <= value <= minutes[high - 1]


def test_busiest_restaurants_include_heavy_hitters_and_exclude_low_volume(
    spark, data_dir
):
    exact = query_exact_results(
        """SELECT city, restaurant_id, count(*), (sum(count(*)) OVER (PARTITION BY city))::BIGINT
           FROM deliveries WHERE city IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY 1, 2""",
        data_dir,
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_busiest_restaurants(spark, data_dir))
    }
    assert {
        key for key, (count, total) in exact.items() if 100 * count >= total
    } <= set(estimates)
    for key, (estimate, city_orders) in estimates.items():
        count, total = exact[key]
        assert city_orders == total and 200 * count >= total >= 200 * abs(
            estimate - count
        )


def test_busiest_restaurants_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.pmod("id", F.lit(1_000))
    restaurant = F.when(bucket < 10, -1).when(bucket < 14, -2).otherwise(F.col("id"))
    orders = spark.range(400_000).select(
        restaurant.alias("restaurant_id"),
        F.lit("Pune").alias("city"),
        F.lit("DELIVERED").alias("status"),
    )
    [(_, restaurant_id, estimate, _)] = collect_rows(busiest_restaurants(orders))
    assert restaurant_id == -1 and abs(estimate - 4_000) <= 2_000


def test_audit_sample_is_correctly_sized_uniform_and_deterministic(spark, data_dir):
    population = query_exact_results(
        """SELECT city, order_id, count(*) OVER (PARTITION BY city),
                  cume_dist() OVER (PARTITION BY city ORDER BY order_id)
           FROM (SELECT DISTINCT city, order_id FROM deliveries WHERE order_id IS NOT NULL)""",
        data_dir,
    )
    sample = collect_rows(queries.city_audit_sample(spark, data_dir))
    stratum_sizes = {city: size for (city, _), (size, _) in population.items()}
    assert (
        len({row[:2] for row in sample})
        == len(sample)
        == sum(min(50, n) for n in stratum_sizes.values())
    )
    for city, order_id, city_orders, weight in sample:
        assert city_orders == population[city, order_id][0]
        assert weight == city_orders / min(50, city_orders)

    in_lower_half = [population[row[:2]][1] <= 0.5 for row in sample if row[2] > 100]
    assert (
        abs(sum(in_lower_half) - len(in_lower_half) / 2)
        <= 2 * len(in_lower_half) ** 0.5
    )

    orders = Inputs(spark, data_dir).orders
    assert_same_rows(audit_sample(orders.union(orders).repartition(5)), sample)
