"""Full pipeline run that deduplicates, corrects and validates orders before writing silver."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dishlake.maintenance.corrections import resolve_corrections
from dishlake.maintenance.dedup import get_latest_versions
from dishlake.operators.sizes import fits_broadcast
from dishlake.plans.full_run import RunResult
from dishlake.plans.gold import DEFAULT_RULES, Rules, build_gold
from dishlake.plans.silver import with_date
from dishlake.quality.cities import build_spelling_map, with_standard_cities
from dishlake.quality.quarantine import with_failure_reasons
from dishlake.restaurants.history import enrich_as_of
from dishlake.sources.partitioned import PartitionedTable
from dishlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    store,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanedRun:
    """Rebuilds ``silver``, ``gold`` and the ``quarantine`` folder from the raw tables and their change logs.

    No previous output is read, so the run is idempotent and safe to retry after an interruption.
    """

    silver: PartitionedTable
    gold: PartitionedTable
    quarantine: str
    rules: Rules = DEFAULT_RULES

    def run(
        self,
        orders: DataFrame,
        corrections: DataFrame,
        restaurants: DataFrame,
        restaurant_changes: DataFrame,
    ) -> RunResult:
        """Keep each order's latest version, apply the corrections and quarantine invalid rows.

        Valid orders get a standardized city name (null if blank) and their restaurant's name and cuisine
        as of the order time. A restaurant that appears only in the change log counts as known. Orders
        are read once and counted in the same pass. A retried task must receive its input rows in the
        same order, which holds for file sources.
        """
        observation = Observation()
        with scratch_scope(self.silver.spark):
            known_ids = restaurants.select("restaurant_id").union(
                restaurant_changes.select("restaurant_id")
            )
            corrected = _get_corrected_orders(
                orders.observe(observation, F.count("*").alias("orders")), corrections
            )
            is_invalid = F.col("reasons") != ""
            validated, metrics = materialize_with_metrics(
                with_failure_reasons(corrected, known_ids, deduplicated=True),
                faulty=F.count_if(is_invalid),
                from_drops=F.count("drop_date"),
            )
            store(validated.filter(is_invalid), self.quarantine)
            valid_orders = validated.filter(~is_invalid).drop("reasons")
            valid_orders = valid_orders.withColumn(
                "city", F.when(F.trim("city") != "", F.col("city"))
            )
            city_counts, restaurant_counts = _counts_per_city_and_restaurant(
                valid_orders
            )
            spelling_map = build_spelling_map(city_counts, weight="count")
            standardized = with_standard_cities(
                valid_orders, spelling_map, key_counts=city_counts
            )
            enriched = enrich_as_of(
                standardized,
                restaurants,
                restaurant_changes,
                key_counts=restaurant_counts,
            )
            write_result = self.silver.overwrite(with_date(enriched.drop("source")))
        # Spark prunes the observation from a plan subtree that turns out to be empty.
        order_count = (
            observation.get["orders"] if metrics["from_drops"] else orders.count()
        )
        counts = {
            "orders": order_count,
            "quarantine": metrics["faulty"],
            "silver": write_result.rows,
        }
        counts["gold"] = build_gold(self.silver, self.gold, self.rules)
        log.info("cleaned run complete, rows per layer: %s", counts)
        return RunResult(self.gold.read(), counts)


def _get_corrected_orders(orders: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row per ``order_id`` with corrections applied, plus every row with a null id.

    Rows with a null id get a unique synthetic key, so they are not deduplicated and do not skew one task.
    """
    corrected_ids, replacements = resolve_corrections(corrections)
    synthetic_key = F.when(
        F.col("order_id").isNull(), F.monotonically_increasing_id()
    ).otherwise(0)
    if not fits_broadcast(corrected_ids):
        # Joining on the same two keys reuses the deduplication shuffle.
        corrected_ids = corrected_ids.withColumn("_number", synthetic_key)
    return (
        get_latest_versions(
            orders.withColumn("_number", synthetic_key), told_apart_by="_number"
        )
        .join(corrected_ids, corrected_ids.columns, "left_anti")
        .drop("_number", "versions")
        .unionByName(replacements, allowMissingColumns=True)
    )


def _counts_per_city_and_restaurant(orders: DataFrame) -> list[DataFrame]:
    """Return the order ``count`` per ``city`` and per ``restaurant_id``, computed in a single pass."""
    keys = ("city", "restaurant_id")
    grouping_key = (
        F.when(F.grouping("city") == 0, "city")
        .otherwise("restaurant_id")
        .alias("counted_by")
    )
    counts = materialize(
        orders.groupingSets([(key,) for key in keys], *keys).agg(
            grouping_key, F.count("*").alias("count")
        )
    )
    return [
        counts.filter(F.col("counted_by") == key).select(key, "count") for key in keys
    ]
