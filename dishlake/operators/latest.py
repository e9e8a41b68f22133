"""Deduplicate to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's maximum row by ``order_cols``, along with ``aggregates`` over all its rows.

    Nulls sort lowest, and the remaining columns break ties. Using an aggregate instead of a window
    reduces a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    return (
        df.groupBy(*keys)
        .agg(
            F.max(F.struct(*order_cols, *other_cols)).alias("_row"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_row.*", *aggregates)
        .select(*df.columns, *aggregates)
    )
