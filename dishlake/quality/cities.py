"""Standardize city names so that reports do not split a city across spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.errors import ReconciliationError
from dishlake.functions.text import normalize_nfc, normalize_text
from dishlake.operators.joins import lookup_join
from dishlake.sources.scratch import materialize, store


def build_spelling_map(orders: DataFrame, weight: str | None = None) -> DataFrame:
    """Map each spelling to its ``standard_city``: the most frequent variant, ties broken lexicographically.

    Spellings refer to the same city if they differ only in case, whitespace or Unicode composition.
    For pre-aggregated orders, ``weight`` names the count column.
    """
    row_count = F.sum(weight) if weight else F.count("*")
    spellings = materialize(
        orders.groupBy("city")
        .agg(row_count.alias("order_rows"))
        .filter(F.trim("city") != "")
        .withColumn("folded", normalize_nfc(normalize_text("city")))
    )
    cities = spellings.groupBy("folded").agg(
        F.min(F.struct(-F.col("order_rows"), "city"))["city"].alias("standard_city"),
        F.sum("order_rows").alias("city_rows"),
    )
    mapped = lookup_join(spellings, cities, ["folded"])
    return mapped.select("city", "standard_city", "order_rows", "city_rows")


def with_standard_cities(
    orders: DataFrame, mapping: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Replace each order's city with its standard spelling. Null and blank cities are unchanged.

    Pass ``key_counts`` (the order ``count`` per ``city``) to avoid an extra scan for skewed keys.
    """
    mapped = lookup_join(
        orders, mapping.select("city", "standard_city"), ["city"], key_counts=key_counts
    )
    return mapped.withColumn("city", F.coalesce("standard_city", "city")).drop(
        "standard_city"
    )


def clean_cities(orders: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write ``city_spellings`` and the standardized ``orders`` to ``output_dir`` and read both back."""
    mapping = store(build_spelling_map(orders), f"{output_dir}/city_spellings")
    cleaned = store(with_standard_cities(orders, mapping), f"{output_dir}/orders")
    input_count = orders.count()
    output_count = cleaned.count()
    if output_count != input_count:
        raise ReconciliationError(
            f"respelling turned {input_count} orders into {output_count}"
        )
    return mapping, cleaned
