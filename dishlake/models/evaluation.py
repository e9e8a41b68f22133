"""Time-based holdout splits and model evaluation metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.functions.orders import order_day

_SCORE_BINS = 10_000


def get_holdout_start_date(df: DataFrame, date_col: Column, days: int) -> date:
    """Return the start of the window of ``days`` calendar days ending on the latest ``date_col``."""
    latest_date = df.agg(F.max(date_col)).first()[0] or date.today()
    return latest_date - timedelta(days - 1)


def split_holdout(orders: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Split orders into a training set and a holdout set of the last ``days`` calendar days."""
    cutoff = F.lit(get_holdout_start_date(orders, order_day(), days)).cast(
        "timestamp_ntz"
    )
    return orders.filter(F.col("order_ts") < cutoff), orders.filter(
        F.col("order_ts") >= cutoff
    )


def compute_classification_metrics(
    scored: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Compute the row count, ROC AUC, and predicted and actual positive rates.

    Metrics are derived from a fixed-size histogram of the probabilities.
    """
    bins = (
        scored.groupBy(F.round(F.col(probability_col) * _SCORE_BINS))
        .agg(F.count("*"), F.sum(label_col), F.sum(probability_col))
        .collect()
    )
    negatives = positives = expected_positives = concordant_pairs = 0
    for _, bin_count, bin_positives, probability_sum in sorted(bins):
        concordant_pairs += bin_positives * (
            negatives + (bin_count - bin_positives) / 2
        )
        negatives = negatives + bin_count - bin_positives
        positives = positives + bin_positives
        expected_positives += probability_sum
    total = negatives + positives
    return {
        "rows": total,
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "predicted_share": expected_positives / total if total else None,
        "actual_share": positives / total if total else None,
    }


def compute_mean_absolute_errors(
    scored: DataFrame, actual_col: str, **predictions: Column
) -> dict[str, float | None]:
    """Compute the mean absolute error of each column in ``predictions``."""
    errors = (
        F.avg(F.abs(value - F.col(actual_col))).alias(name)
        for name, value in predictions.items()
    )
    return scored.agg(*errors).first().asDict()
