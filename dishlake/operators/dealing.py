"""Control the exact number of partitions, and therefore output files, per group."""

from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.operators.joins import lookup_join, salt_hash


def repartition_by_group(
    df: DataFrame, group: Column, partition_counts: Mapping[str, int]
) -> DataFrame:
    """Distribute each string-valued ``group`` evenly over ``partition_counts[group]`` dedicated partitions."""
    if not partition_counts:
        return df
    *offsets, num_partitions = accumulate(partition_counts.values(), initial=0)
    partition_ranges = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_group": list(partition_counts),
                "_first": offsets,
                "_tasks": list(partition_counts.values()),
            }
        )
    )
    return (
        lookup_join(df.withColumn("_group", group), partition_ranges, ["_group"])
        .withColumn(
            "_task", (F.col("_first") + F.pmod(salt_hash(df), "_tasks")).cast("int")
        )
        .repartitionById(num_partitions, "_task")
        .drop("_group", "_first", "_tasks", "_task")
    )
