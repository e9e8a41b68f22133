"""Backfill a date range of the gold table after a rule change."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.plans.gold import (
    Rules,
    assign_rules,
    compute_metrics_from_orders,
    refresh_days,
)
from dishlake.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)


def backfill_from_silver(
    silver: PartitionedTable,
    gold: PartitionedTable,
    start_date: date,
    end_date: date,
    rules: Rules,
) -> int:
    """Like :func:`backfill_days`, but read from the silver table to preserve merged corrections."""
    days = {
        day for day in (*silver.days(), *gold.days()) if start_date <= day <= end_date
    }
    assign_rules(gold, days, rules)
    return refresh_days(silver, gold, days, rules)


def backfill_days(
    orders: DataFrame,
    restaurants: DataFrame,
    gold: PartitionedTable,
    start_date: date,
    end_date: date,
    rules: Rules,
) -> int:
    """Recompute the gold partitions from ``start_date`` through ``end_date`` using ``rules``.

    The date filter is pushed down to the order files, other gold partitions are left untouched, and
    the call is idempotent. Later loads and merges continue to use ``rules`` for these partitions.
    Returns the number of rows written.
    """
    start_ts = F.lit(start_date).cast("timestamp_ntz")
    end_ts = F.date_add(F.lit(end_date), 1).cast("timestamp_ntz")
    orders_in_range = orders.filter(
        (F.col("order_ts") >= start_ts) & (F.col("order_ts") < end_ts)
    )
    existing_days = [day for day in gold.days() if start_date <= day <= end_date]
    count, written_days = gold.replace(
        existing_days, compute_metrics_from_orders(orders_in_range, restaurants, rules)
    )
    assign_rules(gold, [*existing_days, *written_days], rules)
    log.info(
        "backfilled %d gold rows from %s to %s under %s",
        count,
        start_date,
        end_date,
        rules,
    )
    return count
