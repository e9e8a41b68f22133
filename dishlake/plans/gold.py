"""Gold layer: daily delivered orders, gross merchandise value (GMV), delivery time and late rate."""

import logging
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlake.functions.orders import DELIVERED, order_day
from dishlake.operators.totals import (
    aggregate_delivery_totals,
    late_order_rate,
    mean_delivery_minutes,
    roll_up,
    with_restaurant_details,
)
from dishlake.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

GOLD_KEY = ("dt", "restaurant_id", "restaurant_name", "cuisine", "city")


@dataclass(frozen=True)
class Rules:
    """Business rules: the status that counts as a sale, and an optional threshold replacing the late flag."""

    status: str = DELIVERED
    late_after_mins: float | None = None


DEFAULT_RULES = Rules()


def get_rules_by_day(gold: PartitionedTable) -> dict[str, Rules]:
    """Return the rules assigned to each day of ``gold``, keyed by partition name."""
    return {
        day: Rules(**rules)
        for day, rules in (gold.journal("rules").latest() or {}).items()
    }


def assign_rules(
    gold: PartitionedTable, days: Iterable[str | date], rules: Rules
) -> None:
    """Persist ``rules`` for ``days``, so any job that later rebuilds them applies the same rules."""
    current_rules = get_rules_by_day(gold)
    if (
        updated_rules := current_rules | dict.fromkeys(map(str, days), rules)
    ) != current_rules:
        gold.journal("rules").record_next(
            **{day: asdict(day_rules) for day, day_rules in updated_rules.items()}
        )


def compute_restaurant_metrics(
    enriched: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate silver rows into gold metrics per day, restaurant and city. Null keys form groups."""
    return compute_metrics_from_totals(
        aggregate_delivery_totals(enriched, *GOLD_KEY, **asdict(rules))
    )


def aggregate_gold_totals(
    orders: DataFrame, restaurants: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate raw orders to the gold grain before joining the restaurant details."""
    totals = aggregate_delivery_totals(
        orders, order_day(), "restaurant_id", "city", **asdict(rules)
    )
    return with_restaurant_details(totals, restaurants)


def compute_metrics_from_totals(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the gold columns from totals at the gold grain, passing through ``extra_columns``."""
    return totals.select(
        *GOLD_KEY,
        "orders_delivered",
        "gmv",
        mean_delivery_minutes().alias("avg_delivery_mins"),
        "late_count",
        late_order_rate().alias("late_rate"),
        F.round("gmv", 2).alias("gmv_rounded"),
        *extra_columns,
    )


def compute_metrics_from_orders(
    orders: DataFrame, restaurants: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The same rows as :func:`restaurant_metrics`, for runs that do not need silver."""
    return compute_metrics_from_totals(
        aggregate_gold_totals(orders, restaurants, rules)
    )


def compute_city_metrics(
    enriched: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute active restaurants, orders, GMV and order-weighted mean delivery time per day and city."""
    return compute_city_metrics_from_totals(
        aggregate_delivery_totals(
            enriched, "dt", "city", "restaurant_id", **asdict(rules)
        )
    )


def compute_city_metrics_from_totals(totals: DataFrame) -> DataFrame:
    """Like :func:`compute_city_metrics`, but from totals at day, city and restaurant grain or finer."""
    return roll_up(
        totals, "dt", "city", active_restaurants=F.count_distinct("restaurant_id")
    ).select(
        "dt",
        "city",
        "active_restaurants",
        F.col("orders_delivered").alias("total_orders"),
        F.col("gmv").alias("total_gmv"),
        mean_delivery_minutes().alias("avg_delivery_time"),
    )


def write_gold(metrics: DataFrame, gold: PartitionedTable) -> int:
    """Overwrite the gold table and return its row count."""
    count = gold.overwrite(metrics).rows
    log.info("gold holds %d rows at %s", count, gold.path)
    return count


def build_gold(
    silver: PartitionedTable, gold: PartitionedTable, rules: Rules = DEFAULT_RULES
) -> int:
    """Overwrite the gold table with metrics computed from the silver table and return its row count."""
    count = write_gold(compute_restaurant_metrics(silver.read(), rules), gold)
    assign_rules(gold, silver.partitions(), rules)
    return count


def refresh_days(
    silver: PartitionedTable,
    gold: PartitionedTable,
    days: Iterable[str | date],
    rules: Rules = DEFAULT_RULES,
) -> int:
    """Rebuild the gold partitions for ``days`` from silver. No other partition is read or written.

    Each day keeps its assigned rules; ``rules`` is the default for days that have none yet.
    """
    days = list(map(str, days))
    rules_by_day = get_rules_by_day(gold)
    days_by_rules = defaultdict(list, {} if days else {rules: []})
    for day in days:
        days_by_rules[rules_by_day.get(day, rules)].append(day)
    metrics = reduce(
        DataFrame.union,
        (
            compute_restaurant_metrics(silver.read(days_by_rules[day_rules]), day_rules)
            for day_rules in days_by_rules
        ),
    )
    assign_rules(gold, set(days) - set(rules_by_day), rules)
    count = gold.replace(days, metrics).rows
    log.info("rebuilt %d gold rows on %d days", count, len(days))
    return count


def list_recent_days(table: PartitionedTable, lookback_days: int = 7) -> list[date]:
    """List the partition dates within the ``lookback_days`` calendar days ending on the latest one."""
    days = table.days()
    return [day for day in days if (days[-1] - day).days < lookback_days]


def show_sample(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Print a few untruncated rows for manual inspection and return ``df``."""
    df.show(num_rows, truncate=False)
    return df
