"""Estimate DataFrame sizes from query plan statistics without running a job."""

from pyspark.sql import DataFrame

_MIN_BYTES_PER_CORE = 8 * 1024**2


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether the estimated size of ``df`` is within ``max_bytes`` or the session's threshold.

    Always returns False if the session has disabled broadcast joins.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    return _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= max(
        threshold, max_bytes or 0
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the files and cached tables that ``df`` reads."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        _estimate_plan_bytes(sources.apply(index)) for index in range(sources.size())
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if its input is too small to use every core. Call before costly per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_source_bytes(df) < num_cores * _MIN_BYTES_PER_CORE
        else df
    )


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
