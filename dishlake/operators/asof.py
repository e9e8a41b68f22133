"""As-of (point-in-time) joins between facts and a change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishlake.operators.joins import lookup_join
from dishlake.operators.ordered import Ordering, get_max_group_size

LONGEST_JOINED_LOG = 128


def as_of_join(
    facts: DataFrame,
    changelog: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    log_time: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add the value columns of the latest ``changelog`` row for each fact's key as of ``fact_time``.

    ``changelog`` must have non-null keys and one row per key and time. A row is valid from its
    ``log_time`` inclusive, or from the beginning if that is null. A fact with a null time can only
    match a row with a null time. Facts are never dropped or duplicated.
    Pass ``key_counts``, the facts' ``count`` per key, to avoid an extra scan to detect hot keys.
    """
    state = F.struct(
        *(name for name in changelog.columns if name not in (*keys, log_time))
    )
    changelog = changelog.select(
        *keys, F.col(log_time).alias("_since"), state.alias("_state")
    )
    if get_max_group_size(changelog, keys) <= LONGEST_JOINED_LOG:
        joined = _as_of_by_join(facts, changelog, keys, fact_time, key_counts)
    else:
        joined = _as_of_by_merge(facts, changelog, keys, fact_time)
    return joined.select(*facts.columns, "_current.*")


def _as_of_by_join(
    facts: DataFrame,
    changelog: DataFrame,
    keys: Sequence[str],
    time: str,
    key_counts: DataFrame | None,
) -> DataFrame:
    """Join on the keys and filter by validity interval. Needs few log rows per key to limit fan-out."""
    window = Window.partitionBy(*keys).orderBy("_since")
    intervals = changelog.withColumns(
        {
            "_until": F.lead("_since").over(window),
            "_is_later": F.row_number().over(window) > 1,
        }
    )
    has_started = F.col("_since").isNull() | (
        F.col("_since") <= F.col(time)
    ).eqNullSafe(True)
    has_ended = (F.col("_until") <= F.col(time)).eqNullSafe(True)
    # A fact that predates every log row for its key is kept via the first interval, with null state.
    is_first = ~F.col("_is_later").eqNullSafe(True)
    return (
        lookup_join(facts, intervals, keys, key_counts=key_counts)
        .filter((has_started | is_first) & ~has_ended)
        .withColumn("_current", F.when(has_started, F.col("_state")))
    )


def _as_of_by_merge(
    facts: DataFrame, changelog: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Union and sort the facts and log rows, then forward-fill the state, avoiding join fan-out."""
    ordering = Ordering(keys, [time, "_is_fact"])
    merged = facts.withColumn("_is_fact", F.lit(True)).unionByName(
        changelog.withColumnRenamed("_since", time), allowMissingColumns=True
    )
    return ordering.with_latest(ordering.sliced(merged), "_current", "_state").filter(
        "_is_fact"
    )
