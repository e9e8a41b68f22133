"""Tests for model accuracy on holdout data, absence of data leakage and edge-case handling."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.definitions import get_sql_definition
from dishlake.models import cuisine, demand, queries
from dishlake.models.dropout import DropoutModel
from dishlake.models.evaluation import (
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
from tests.support import assert_same_rows, at, make_df, collect_rows, run_sql


def auc(labels, scores):
    num_positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def query_deliveries(sql, data_dir):
    return run_sql(
        f"WITH deliveries AS ({get_sql_definition('deliveries')}) {sql}", data_dir
    )


def test_late_delivery_model_meets_auc_threshold_and_is_calibrated(spark, medium_dir):
    predictions_df = queries.late_delivery_prediction(spark, medium_dir)
    holdout_sql = """SELECT order_id, restaurant_id, order_ts, late::INT FROM deliveries
                   QUALIFY dt > max(dt) OVER () - 14"""
    assert_same_rows(
        predictions_df.drop("late_probability"),
        query_deliveries(holdout_sql, medium_dir),
    )

    pdf = predictions_df.toPandas()
    auc_score = auc(pdf.is_late, pdf.late_probability)
    assert auc_score >= 0.8
    assert pdf.late_probability.mean() == pytest.approx(pdf.is_late.mean(), abs=0.04)
    assert compute_classification_metrics(
        predictions_df, "is_late", "late_probability"
    )["auc"] == pytest.approx(auc_score, abs=1e-3)


def test_delivery_time_model_outperforms_mean_baseline(spark, medium_dir):
    predictions_df = queries.delivery_time_prediction(spark, medium_dir)
    source_sql = "FROM deliveries WHERE minutes > 0 AND minutes <= 180"
    holdout_filter = f"dt > (SELECT max(dt) {source_sql}) - 14"
    holdout_sql = f"SELECT order_id, restaurant_id, order_ts, minutes {source_sql} AND {holdout_filter}"
    assert_same_rows(
        predictions_df.drop("predicted_mins"), query_deliveries(holdout_sql, medium_dir)
    )

    [(train_mean,)] = collect_rows(
        query_deliveries(
            f"SELECT avg(minutes) {source_sql} AND NOT {holdout_filter}", medium_dir
        )
    )
    pdf = predictions_df.toPandas()
    mae = (pdf.predicted_mins - pdf.actual_mins).abs().mean()
    assert mae <= 0.75 * (train_mean - pdf.actual_mins).abs().mean()


def test_saved_order_models_score_unlabelled_orders(spark, tmp_path, awkward):
    fitted_model = LateDeliveryModel.fit(awkward.orders, str(tmp_path))
    feature_schema = {
        name: schemas.ORDERS[name]
        for name in ("restaurant_id", "city", "order_ts", "distance_m")
    }
    new_orders = make_df(
        spark,
        feature_schema,
        [(1, "Pune", at("2026-04-01"), 900), (777, "Unseen", None, -1), {}],
    )

    def collect_predictions(model):
        return collect_rows(model.times.predict(model.predict(new_orders)))

    assert_same_rows(
        collect_predictions(LateDeliveryModel.load(spark, str(tmp_path))),
        collect_predictions(fitted_model),
    )
    assert all(
        0 <= probability <= 1 and 0 < mins < 500
        for *_, probability, mins in collect_predictions(fitted_model)
    )


def test_holdout_splits_at_midnight(spark):
    timestamps = ["2026-03-01 23:59:59.999999", "2026-03-02", "2026-03-15 00:00:01"]
    orders = make_df(
        spark, {"order_ts": "timestamp_ntz"}, zip([*map(at, timestamps), None])
    )
    assert [split_df.count() for split_df in split_holdout(orders, 14)] == [1, 2]


@pytest.mark.parametrize("dataset, limit", [("medium_dir", 1), ("large_dir", 0.75)])
def test_forecast_outperforms_baseline(spark, request, dataset, limit):
    pdf = queries.city_demand_forecast(
        spark, request.getfixturevalue(dataset)
    ).toPandas()
    total_abs_error = (pdf.forecast_orders - pdf.actual_orders).abs().sum()
    assert (
        total_abs_error < limit * (pdf.baseline_orders - pdf.actual_orders).abs().sum()
    )


def test_forecast_covers_all_known_cities_without_holdout_leakage(awkward, awkward_dir):
    volumes_df = aggregate_daily_city_volumes(awkward.orders)
    start = get_holdout_start_date(volumes_df, F.col("dt"), 7)
    forecast_df = demand.forecast_week(volumes_df, start)
    expected_sql = f"""SELECT city, DATE '{start}' + n::INT AS day, count(*) FILTER (dt = day),
                          count(*) FILTER (DATE '{start}' - dt BETWEEN 1 AND 28) / 28
                   FROM (SELECT city, dt, unnest(range(7)) AS n FROM deliveries)
                   WHERE city IS NOT NULL GROUP BY city, n HAVING min(dt) < '{start}'"""
    assert_same_rows(
        forecast_df.drop("forecast_orders"), query_deliveries(expected_sql, awkward_dir)
    )
    train_only_forecast_df = demand.forecast_week(
        volumes_df.where(F.col("dt") < start), start
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual_orders"), forecast_df.drop("actual_orders")
    )
    assert all(
        0 <= value < 1e6
        for (value,) in collect_rows(forecast_df.select("forecast_orders"))
    )


def test_cuisine_model_predicts_from_restaurant_names(spark, large_dir):
    pdf = queries.cuisine_prediction(spark, large_dir).toPandas()
    holdout_pdf = pdf[pdf.held_back]
    assert len(holdout_pdf) >= 500 and pdf.restaurant_id.is_unique
    assert (holdout_pdf.predicted_cuisine == holdout_pdf.known_cuisine).mean() >= 0.7
    assert set(pdf.predicted_cuisine) <= set(pdf[~pdf.held_back].known_cuisine.dropna())


def test_missing_cuisines_are_imputed_and_flagged(spark):
    labelled_rows = [
        (1, "Red Wok", "Noodles"),
        (2, "Wok Inn", " noodles"),
        (3, "Red Oven", "Pizza"),
    ]
    unlabelled_rows = [
        (3, "Red Oven", None),
        (4, "OVEN 42", ""),
        (5, "Unheard", None),
        (6, None, " "),
    ]
    restaurants = make_df(spark, schemas.RESTAURANTS, labelled_rows + unlabelled_rows)
    names_df = cuisine.labelled_names(restaurants)
    imputed_df = cuisine.impute_missing_cuisines(
        restaurants, cuisine.with_predicted_cuisine(names_df, names_df)
    )
    assert_same_rows(
        imputed_df.select("restaurant_id", "cuisine", "cuisine_predicted"),
        [(restaurant_id, label, False) for restaurant_id, _, label in labelled_rows]
        + [
            (3, "Pizza", False),
            (4, "Pizza", True),
            (5, "Noodles", True),
            (6, "Noodles", True),
        ],
    )
    untrained_predictions_df = cuisine.with_predicted_cuisine(
        names_df, names_df.limit(0)
    )
    assert collect_rows(
        untrained_predictions_df.select("predicted_cuisine").distinct()
    ) == [(None,)]


def test_dropout_model_meets_auc_threshold(spark, medium_dir):
    predictions_df = queries.restaurant_dropout_prediction(spark, medium_dir)
    expected_sql = """SELECT restaurant_id, count(*) FILTER (age BETWEEN 14 AND 41) AS n, (min(age) >= 14)::INT
                  FROM (SELECT restaurant_id, max(dt) OVER () - dt AS age FROM deliveries
                        WHERE restaurant_id IS NOT NULL)
                  GROUP BY restaurant_id HAVING n > 0"""
    assert_same_rows(
        predictions_df.drop("dropout_probability"),
        query_deliveries(expected_sql, medium_dir),
    )
    pdf = predictions_df.toPandas()
    assert auc(pdf.dropped_out, pdf.dropout_probability) >= 0.75


def test_dropout_model_has_no_holdout_leakage(spark, tmp_path, small_dir):
    daily_totals_df = aggregate_restaurant_daily_totals(Inputs(spark, small_dir).orders)
    cutoff = get_holdout_start_date(daily_totals_df, F.col("dt"), 14)
    train_df = daily_totals_df.where(F.col("dt") < cutoff)
    predictions_df = DropoutModel.fit(
        daily_totals_df, cutoff, str(tmp_path / "a")
    ).predict(daily_totals_df, cutoff)
    DropoutModel.fit(train_df, cutoff, str(tmp_path / "b"))
    train_only_predictions_df = DropoutModel.load(str(tmp_path / "b")).predict(
        train_df, cutoff
    )
    assert_same_rows(
        predictions_df.drop("dropped_out"),
        train_only_predictions_df.drop("dropped_out"),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("dataset", ["awkward_dir", "large_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, dataset):
    pdf = queries.restaurant_segments(
        spark, request.getfixturevalue(dataset)
    ).toPandas()
    features = np.column_stack(
        [np.log(pdf.orders_delivered), pdf.avg_order_value, pdf.late_rate]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == {1, 2, 3, 4, 5}

    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(1, 6)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.6 * (features**2).sum()


@pytest.mark.parametrize(
    "values", [[7] * 9, [1, 1, 1, 2, 2, 3], [1] * 200 + [2, 3, 4, 5]]
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, tmp_path, values
):
    orders = [
        {"restaurant_id": n, "status": "DELIVERED", "order_value": Decimal(value)}
        for n, value in enumerate(values)
    ]
    segmented_df = segment_restaurants(
        make_df(spark, schemas.ORDERS, orders), str(tmp_path)
    )
    assigned_segments = collect_rows(
        segmented_df.select("avg_order_value", "segment").distinct().select("segment")
    )
    assert sorted(assigned_segments) == [(n + 1,) for n in range(len(set(values)))]
    assert spark.read.parquet(str(tmp_path / "centres")).count() == len(
        assigned_segments
    )


def test_adjusted_delivery_times_match_dense_ridge_solution(spark, awkward_dir):
    pdf = query_deliveries(
        """SELECT restaurant_id, city || dt AS city_day, minutes FROM deliveries
           WHERE restaurant_id IS NOT NULL AND city IS NOT NULL AND minutes > 0 AND minutes <= 180""",
        awkward_dir,
    ).to_pandas()
    design_matrix = pd.get_dummies(
        pdf, columns=["restaurant_id", "city_day"], dtype=float
    )
    design_matrix = design_matrix.drop(columns="minutes").to_numpy()
    mean = pdf.minutes.mean()
    normal_matrix = design_matrix.T @ design_matrix + 20 * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(normal_matrix, design_matrix.T @ (pdf.minutes - mean))

    expected = pdf.groupby("restaurant_id").minutes.agg(["count", "mean"])
    expected["adjusted"] = mean + effects[: len(expected)]
    adjusted_df = queries.adjusted_delivery_times(spark, awkward_dir)
    assert_same_rows(adjusted_df, list(expected.itertuples(name=None)), tolerance=1e-8)
