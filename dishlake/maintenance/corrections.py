"""Apply the order corrections log: refunds, amount and timestamp changes, deletes and missing orders."""

import logging
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.functions.orders import is_delivered, is_late, order_day
from dishlake.operators.joins import lookup_join
from dishlake.operators.latest import get_max_row_per_key
from dishlake.plans.gold import DEFAULT_RULES, Rules, refresh_days
from dishlake.plans.ledger import DropLedger
from dishlake.plans.silver import enrich_orders
from dishlake.sources.partitioned import PartitionedTable, MetadataTable
from dishlake.sources.scratch import materialize

log = logging.getLogger(__name__)

_VERSION_COLUMNS = ("corrected_ts", "correction_id")


def resolve_corrections(corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve a corrections log into the order ids to delete and the replacement rows to insert.

    For each order, use the entry with the latest ``corrected_ts``, then the highest ``correction_id``.
    """
    return _split_deletes_and_inserts(materialize(_get_latest_corrections(corrections)))


def _get_latest_corrections(corrections: DataFrame) -> DataFrame:
    return get_max_row_per_key(corrections, ["order_id"], _VERSION_COLUMNS)


def _split_deletes_and_inserts(
    latest_corrections: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    replacements = latest_corrections.filter(F.col("op") != schemas.DELETE).select(
        *schemas.ORDER_STATE
    )
    return latest_corrections.select("order_id"), replacements


def _drop_superseded(
    latest_corrections: DataFrame, applied: MetadataTable
) -> DataFrame:
    """Drop corrections that are older than one already merged for the same order."""
    if not applied.exists():
        return latest_corrections
    latest_applied = (
        applied.read()
        .groupBy("order_id")
        .agg(F.max(F.struct(*_VERSION_COLUMNS)).alias("latest"))
    )
    is_older = (F.struct(*_VERSION_COLUMNS) < F.col("latest")).eqNullSafe(True)
    return (
        latest_corrections.join(latest_applied, "order_id", "left")
        .filter(~is_older)
        .drop("latest")
    )


def merge_corrections(
    corrections: DataFrame,
    restaurants: DataFrame,
    silver: PartitionedTable,
    gold: PartitionedTable | None = None,
    rules: Rules = DEFAULT_RULES,
) -> list[str]:
    """Upsert and delete silver orders by ``order_id``, and return the rewritten date partitions.

    ``corrected`` is true on rows from the log and null on all others. The merge is idempotent and safe
    to retry after an interruption. Silver tracks the corrections already applied, so logs can arrive
    in any order. If ``gold`` is given, the same partitions are rebuilt there, each with its existing
    rules; ``rules`` applies only to new partitions.
    """
    silver.recover()
    order_dates = silver.read().select("order_id", "dt")
    applied = DropLedger(silver).corrections
    latest_corrections = materialize(
        _drop_superseded(_get_latest_corrections(corrections), applied)
    )
    # Record these first, so an older log cannot be applied between an interrupted merge and its retry.
    applied.add(latest_corrections)
    corrected_ids, replacements = _split_deletes_and_inserts(latest_corrections)
    inserts = enrich_orders(replacements, restaurants).withColumn(
        "corrected", F.lit(True)
    )
    deletes = lookup_join(order_dates, corrected_ids, ["order_id"], "left_semi")
    days = silver.partitions_of(
        deletes.select("dt").union(replacements.select(order_day()))
    )
    silver.declare(inserts.schema)

    def apply_corrections(existing: DataFrame) -> DataFrame:
        unchanged = lookup_join(existing, corrected_ids, ["order_id"], "left_anti")
        return unchanged.unionByName(inserts, allowMissingColumns=True)

    if gold is None:
        silver.rewrite(days, apply_corrections)
    else:
        # Journal the partitions first: after the rewrite, silver no longer shows which ones lost orders.
        stale_journal = gold.journal("stale")
        stale_journal.begin(uuid4().hex, days=days)
        silver.rewrite(days, apply_corrections)
        for step_id, details in stale_journal.unfinished().items():
            refresh_days(silver, gold, details["days"], rules)
            stale_journal.finish(step_id)
    log.info("merged corrections into %d days of %s", len(days), silver.path)
    return days


def compute_restatement(orders: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the before and after values of the restaurant-day metrics that the corrections change.

    Each row is flagged as part of the before state, the after state or both, so one aggregation suffices.
    """
    corrected_ids, replacements = resolve_corrections(corrections)

    def select_metric_inputs(df: DataFrame) -> DataFrame:
        return df.filter(is_delivered()).select(
            "order_id",
            order_day(),
            "restaurant_id",
            "city",
            "order_value",
            is_late().alias("late"),
        )

    original = lookup_join(
        select_metric_inputs(orders),
        corrected_ids.withColumn("after", F.lit(False)),
        ["order_id"],
    )
    original = original.withColumns(
        {"before": F.lit(True), "after": F.col("after").isNull()}
    )
    corrected = select_metric_inputs(replacements).withColumns(
        {"before": F.lit(False), "after": F.lit(True)}
    )

    measures = {
        "orders": F.count_if,
        "gmv": lambda in_state: F.sum(F.when(in_state, F.col("order_value"))),
        "late": lambda in_state: F.count_if(in_state & F.col("late")),
    }

    def build_metrics_struct(state: str) -> Column:
        return F.struct(*(F.col(f"{name}_{state}").alias(name) for name in measures))

    return (
        original.unionByName(corrected)
        .groupBy("dt", "restaurant_id", "city")
        .agg(
            *(
                measure(F.col(state)).alias(f"{name}_{state}")
                for name, measure in measures.items()
                for state in ("before", "after")
            )
        )
        .filter(build_metrics_struct("before") != build_metrics_struct("after"))
    )
