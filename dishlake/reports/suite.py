"""Run the standard reports individually or refresh the full suite."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from dishlake.plans.publish import to_published_schema
from dishlake.reports import standard
from dishlake.session import run_concurrently
from dishlake.sources.partitioned import PartitionedTable
from dishlake.sources.scratch import store

log = logging.getLogger(__name__)

REPORTS = {
    report.__name__: report
    for report in (
        standard.latest_metrics,
        standard.gmv_trend_by_city,
        standard.top_restaurants_per_day,
        standard.late_delivery_by_cuisine,
        standard.city_performance,
        standard.daily_performance,
        standard.gmv_by_city,
        standard.top_restaurants,
        standard.avg_late_rate_by_cuisine,
        standard.daily_orders,
    )
}


def read_latest_metrics(gold: PartitionedTable, rows: int = 10) -> DataFrame:
    """Run ``latest_metrics`` on the latest partitions, doubling the lookback until it covers ``rows`` rows."""
    days, num_days = gold.days(), 1
    while num_days <= len(days):
        recent_gold = gold.read(days[-num_days:])
        if recent_gold.limit(rows).count() == rows:
            return standard.latest_metrics(to_published_schema(recent_gold), rows)
        num_days *= 2
    return standard.latest_metrics(to_published_schema(gold.read()), rows)


def run_report(name: str, gold: PartitionedTable) -> DataFrame:
    """Run the standard report ``name`` against the stored gold table."""
    if name == standard.latest_metrics.__name__:
        return read_latest_metrics(gold)
    return REPORTS[name](to_published_schema(gold.read()))


def refresh_reports(gold: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Compute every report from ``gold`` and overwrite its output at ``<output_dir>/<report>``.

    Returns the written reports, keyed by name.
    """
    writes = (
        partial(store, report(gold), f"{output_dir}/{name}")
        for name, report in REPORTS.items()
    )
    results = run_concurrently(gold.sparkSession, *writes)
    log.info("refreshed %d reports in %s", len(results), output_dir)
    return dict(zip(REPORTS, results))
