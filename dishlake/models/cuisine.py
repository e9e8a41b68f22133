"""Predict cuisines from restaurant names to impute missing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.functions.text import words
from dishlake.operators.joins import lookup_join
from dishlake.sources.scratch import materialize

# A word seen this many times gets a confidence score of half its purity.
_SMOOTHING_COUNT = 5


def labelled_names(restaurants: DataFrame) -> DataFrame:
    """Return the minimum name and minimum lower-cased, trimmed ``known_cuisine`` per non-null id."""
    return (
        restaurants.filter(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(
            F.min("name").alias("name"),
            F.min(_normalized_cuisine()).alias("known_cuisine"),
        )
    )


def with_predicted_cuisine(names: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``predicted_cuisine``, based on the highest-confidence word in each name.

    The model is a decision list. This suits names, where one word ("Wok") carries the signal and the
    others are noise, and it needs only one row per word regardless of the number of cuisines. Names
    with no known words fall back to the most common cuisine in ``training``.
    """
    training = training.filter(F.col("known_cuisine").isNotNull())
    fallback_cuisine = (
        training.groupBy("known_cuisine")
        .count()
        .agg(_most_frequent_value("known_cuisine"))
        .scalar()
    )
    rules = (
        _explode_name_words(training, "known_cuisine")
        .groupBy("word", "known_cuisine")
        .count()
        .groupBy("word")
        .agg(
            (F.max("count") / (F.sum("count") + _SMOOTHING_COUNT)).alias("trust"),
            _most_frequent_value("known_cuisine").alias("cuisine"),
        )
    )
    best_matches = (
        lookup_join(
            _explode_name_words(names, "restaurant_id"),
            materialize(rules),
            ["word"],
            "inner",
        )
        .groupBy("restaurant_id")
        .agg(F.max(F.struct("trust", "cuisine"))["cuisine"].alias("predicted_cuisine"))
    )
    predictions = names.join(best_matches, "restaurant_id", "left")
    return predictions.withColumn(
        "predicted_cuisine", F.coalesce("predicted_cuisine", fallback_cuisine)
    )


def impute_missing_cuisines(
    restaurants: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return all restaurant rows with blank cuisines imputed and predictions flagged in ``cuisine_predicted``.

    A known cuisine from another row with the same id takes precedence over a prediction. Both use the
    most frequent spelling in ``restaurants``, since reports compare cuisines by exact match.
    """
    spelling_map = (
        restaurants.groupBy(_normalized_cuisine().alias("label"), "cuisine")
        .count()
        .groupBy("label")
        .agg(_most_frequent_value("cuisine").alias("filling"))
    )
    labels = predictions.select(
        "restaurant_id",
        F.coalesce("known_cuisine", "predicted_cuisine").alias("label"),
        F.isnull("known_cuisine").alias("is_guess"),
    )
    joined = lookup_join(
        lookup_join(restaurants, labels, ["restaurant_id"]), spelling_map, ["label"]
    )
    is_imputed = _normalized_cuisine().isNull() & F.col("filling").isNotNull()
    return joined.withColumns(
        {
            "cuisine": F.when(is_imputed, F.col("filling")).otherwise(F.col("cuisine")),
            "cuisine_predicted": is_imputed & F.col("is_guess"),
        }
    ).drop("label", "is_guess", "filling")


def _normalized_cuisine() -> Column:
    return F.nullif(F.trim(F.lower("cuisine")), F.lit(""))


def _explode_name_words(names: DataFrame, passthrough_column: str) -> DataFrame:
    return names.select(
        passthrough_column, F.explode(F.array_distinct(words("name"))).alias("word")
    )


def _most_frequent_value(column: str) -> Column:
    return F.max(F.struct("count", column))[column]
