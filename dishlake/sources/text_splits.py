"""Read text files so that the first line of each input split can be identified and read separately.

Spark packs several small files into one task and does not expose a line's position in its file. This
reader uses one partition per split, so a row's index in its partition is also its index in its split.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishlake.functions.cells import is_blank
from dishlake.operators.sizes import estimate_source_bytes

_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class TextSplits:
    """Non-blank text lines with columns ``file_path``, ``split``, ``line`` and ``opens_split``."""

    by_split: DataFrame
    tasks: int

    @classmethod
    def open(cls, spark: SparkSession, paths: str | list[str]) -> "TextSplits":
        """Plan splits from the current listing of files, globs or directory trees, without reading data."""
        # Plan the splits in a cloned session so the config changes do not affect other queries.
        cloned_session = spark._jsparkSession.cloneSession()
        reader = cloned_session.read().option("recursiveFileLookup", True)
        text_jdf = reader.text(
            spark._jvm.PythonUtils.toSeq([paths] if isinstance(paths, str) else paths)
        )
        lines = DataFrame(text_jdf, spark).select(
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line"),
        )
        sql_conf = cloned_session.sessionState().conf()
        total_bytes = estimate_source_bytes(lines)
        cores = spark.sparkContext.defaultParallelism
        bytes_per_core = max(sql_conf.filesOpenCostInBytes(), total_bytes // cores + 1)
        split_bytes = min(sql_conf.filesMaxPartitionBytes(), bytes_per_core)
        cloned_session.conf().unset("spark.sql.files.maxPartitionNum")
        for key in ("maxPartitionBytes", "openCostInBytes"):
            cloned_session.conf().set(f"spark.sql.files.{key}", str(split_bytes))
        lines_jdf = lines.filter(~is_blank(F.col("line")))._jdf
        split_lines = DataFrame(
            spark._jsparkSession.createDataFrame(lines_jdf.rdd(), lines_jdf.schema()),
            spark,
        )
        is_first_line = F.monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS) == 0
        return cls(
            split_lines.withColumn("opens_split", is_first_line),
            max(cores, total_bytes // split_bytes),
        )

    def lines(self) -> DataFrame:
        """Return all lines, coalesced so that small files share a task."""
        return self.by_split.coalesce(self.tasks)

    def first_lines(self) -> DataFrame:
        """Return the first line of each split without scanning the rest."""
        spark = self.by_split.sparkSession
        limit_per_partition = self.by_split.limit(1)._jdf.logicalPlan().child()
        dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
        first_lines_jdf = dataset_cls.ofRows(spark._jsparkSession, limit_per_partition)
        return (
            DataFrame(first_lines_jdf, spark).drop("opens_split").coalesce(self.tasks)
        )
