"""Restaurant name and cuisine history (SCD Type 2) and point-in-time enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.operators.asof import as_of_join
from dishlake.operators.latest import get_max_row_per_key
from dishlake.operators.ordered import Ordering
from dishlake.restaurants.listing import deduplicate_restaurants


def build_timeline(restaurants: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each id's states with their ``valid_from`` and ``source`` (list, change or deleted).

    The initial snapshot has a null ``valid_from``. Timestamp ties resolve to the highest ``change_id``.
    """
    snapshot = deduplicate_restaurants(restaurants).withColumn("source", F.lit("list"))
    is_upsert = F.col("op") != schemas.DELETE
    change_states = get_max_row_per_key(
        changes, ["restaurant_id", "changed_ts"], ["change_id"]
    ).select(
        "restaurant_id",
        F.col("changed_ts").alias("valid_from"),
        F.when(is_upsert, F.col("name")).alias("name"),
        F.when(is_upsert, F.col("cuisine")).alias("cuisine"),
        F.when(is_upsert, "change").otherwise("deleted").alias("source"),
    )
    return change_states.unionByName(snapshot, allowMissingColumns=True)


def versions(restaurants: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with one version per continuous period of unchanged name and cuisine.

    ``valid_from`` is inclusive and null for the initial snapshot; ``valid_to`` is exclusive and null
    for the current version. No-op changes do not create a version, and deletes leave gaps.
    """
    by_time = Ordering(["restaurant_id"], ["valid_from"])
    state = F.when(F.col("source") != "deleted", F.struct("name", "cuisine"))
    states = build_timeline(restaurants, changes).select(
        "restaurant_id", "valid_from", state.alias("state")
    )

    states = by_time.with_previous(by_time.sliced(states), "previous", "state")
    transitions = states.filter(
        ~F.col("state").eqNullSafe(F.col("previous.state"))
    ).drop("previous")
    is_present = F.col("state").isNotNull()
    transitions = by_time.with_running_sums(transitions, version=is_present.cast("int"))
    return (
        by_time.with_next(transitions, "next")
        .filter(is_present)
        .select(
            "restaurant_id",
            "version",
            "state.*",
            "valid_from",
            F.col("next.valid_from").alias("valid_to"),
        )
    )


def enrich_as_of(
    orders: DataFrame,
    restaurants: DataFrame,
    changes: DataFrame,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Enrich each order with its restaurant's name and cuisine as of order time, preserving the row count.

    ``source`` records their origin: list, change, deleted or unknown. Pass ``key_counts``, the order
    ``count`` per ``restaurant_id``, to avoid an extra scan of the orders to detect skewed keys.
    """
    states = build_timeline(restaurants, changes).withColumnRenamed(
        "name", "restaurant_name"
    )
    enriched = as_of_join(
        orders, states, ["restaurant_id"], "order_ts", "valid_from", key_counts
    )
    return enriched.fillna("unknown", "source")
