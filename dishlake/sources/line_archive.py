"""Archive raw CSV files as a table of numbered lines, and restore them to files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dishlake.functions.cells import is_blank
from dishlake.operators.joins import lookup_join
from dishlake.operators.sizes import estimate_source_bytes
from dishlake.sources.scratch import materialize

_SHORTEST_PIECE, _LONGEST_PIECE = 5_000, 1_000_000
_CHUNKS_PER_CORE = 4
_STORED_BYTES_PER_LINE = 30


def archive_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as (file_path, line_no, line) rows, numbered from 1 within each file.

    Each task numbers its own split, so the per-file running total only needs the splits' line counts.
    """
    lines_df = materialize(
        spark.read.text(paths, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    splits_df = lines_df.groupBy("file_path", "split").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_path").orderBy("split"))
    offsets_df = splits_df.select(
        "file_path", "split", (last_line_no - F.col("last_serial")).alias("shift")
    )
    return lookup_join(
        lines_df, materialize(offsets_df), ["file_path", "split"]
    ).select("file_path", (F.col("serial") + F.col("shift")).alias("line_no"), "line")


def restore_files(
    lines_df: DataFrame, folder: str, lines_per_piece: int | None = None
) -> str:
    """Write archived lines as CSV files under a new ``folder``, and return its path."""
    write_chunks(split_into_chunks(lines_df, lines_per_piece), folder)
    return folder


def split_into_chunks(
    lines_df: DataFrame, lines_per_piece: int | None = None
) -> DataFrame:
    """Return (piece, line_no, line) rows in which each chunk starts with its file's header.

    Large files are split into several chunks so that no single task has to write an entire one.
    """
    if lines_per_piece is None:
        num_chunks = (
            _CHUNKS_PER_CORE * lines_df.sparkSession.sparkContext.defaultParallelism
        )
        estimated_lines = estimate_source_bytes(lines_df) // _STORED_BYTES_PER_LINE
        lines_per_piece = min(
            max(estimated_lines // num_chunks, _SHORTEST_PIECE), _LONGEST_PIECE
        )
    lines_df = lines_df.withColumn(
        "number", F.floor(F.col("line_no") / lines_per_piece)
    )
    headers_df = (
        lines_df.filter(~is_blank(F.col("line")))
        .groupBy("file_path", "number")
        .agg(F.min(F.struct("line_no", "line")).alias("first"))
        .withColumn("header", F.min("first").over(Window.partitionBy("file_path")))
        .filter(F.col("first") != F.col("header"))
        .select("file_path", "number", "header.*")
    )
    chunk_id = F.concat_ws("-", _file_key(), "number").alias("piece")
    return lines_df.unionByName(headers_df).select(chunk_id, "line_no", "line")


def write_chunks(chunks_df: DataFrame, folder: str, *outer_partition_cols: str) -> None:
    """Write each chunk as one text file in line order, partitioned first by ``outer_partition_cols``."""
    partition_cols = [*outer_partition_cols, "piece"]
    sorted_df = chunks_df.repartition("piece").sortWithinPartitions(
        *partition_cols, "line_no"
    )
    sorted_df.drop("line_no").write.partitionBy(*partition_cols).text(folder)


def with_archived_paths(df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Replace the ``file_path`` of rows read from restored files with the original archived path."""
    paths_df = materialize(
        lines_df.select("file_path").distinct().withColumn("key", _file_key())
    )
    join_key = F.substring_index(F.substring_index("file_path", "piece=", -1), "-", 1)
    keyed_df = df.withColumn("key", join_key).drop("file_path")
    return lookup_join(keyed_df, paths_df, ["key"]).select(*df.columns)


def _file_key() -> Column:
    """Hash ``file_path`` to a short key that is a valid name on any file system."""
    return F.md5("file_path")
