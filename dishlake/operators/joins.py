"""Equi-joins with size-aware broadcasting and hot key salting."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.operators.sizes import fits_broadcast
from dishlake.schemas import quoted
from dishlake.sources.scratch import materialize_with_metrics

ROWS_PER_SALT = 20_000
MAX_SALTS = 4_096
# Caps the size of the hot key broadcast. Any key beyond the cap holds under 1/10,000 of the rows
# and is joined without salting.
MAX_HOT_KEYS = 10_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    count_on: DataFrame | None = None,
    key_counts: DataFrame | None = None,
    broadcast_bytes: int | None = None,
    salted: bool = True,
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, to ``lookup``.

    Equivalent to a regular left, inner, left_semi or left_anti join, with the fact columns first.
    ``lookup`` is broadcast if it fits the size limit. Otherwise the keys are counted eagerly and both
    sides are shuffled, with each hot key's facts salted across tasks and its lookup rows replicated
    for each salt. ``count_on`` is a DataFrame with the same keys as the facts that is cheaper to count.
    ``key_counts``, the facts' precomputed ``count`` per key, skips the counting entirely.
    Pass ``salted=False`` if the facts are too expensive to compute twice; AQE then handles the skew.
    """
    if fits_broadcast(lookup, broadcast_bytes):
        return _join(facts, F.broadcast(lookup), keys, how, nulls_match)
    if key_counts is None:
        key_counts = (facts if count_on is None else count_on).groupBy(*keys).count()
    hot_keys = _find_hot_keys(key_counts, keys) if salted else None
    if hot_keys is None:
        return _join(facts, lookup, keys, how, nulls_match)

    def salted(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = _join(
            df, F.broadcast(hot_keys), keys, "left", nulls_match=True
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    fact_salt = F.when(num_salts > 1, F.pmod(salt_hash(facts), num_salts)).otherwise(0)
    lookup_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_dfs = salted(facts, fact_salt), salted(lookup, lookup_salts)
    return _join(*salted_dfs, [*keys, "_salt"], how, nulls_match).drop("_salt")


def salt_hash(df: DataFrame) -> Column:
    """Hash each row with its partition id, so duplicates in different partitions are also spread out.

    Unlike a random salt, the hash is deterministic across task retries.
    """
    return F.xxhash64(F.spark_partition_id(), *map(quoted, df.columns))


def _find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys with too many rows for one task and their ``_salts`` count, or None if there are none."""
    num_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys, metrics = materialize_with_metrics(
        key_counts.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(*keys, num_salts.alias("_salts")),
        keys=F.count("*"),
    )
    return hot_keys if metrics["keys"] else None


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    def keys_equal(key: str, alias: str) -> Column:
        return (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )

    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_, (keys_equal(key, alias) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
