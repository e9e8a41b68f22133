"""Infer CSV column types from a full scan of the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake.functions.cells import matches_type_format, parse_cell
from dishlake.schemas import Schema
from dishlake.sources.csv_files import CsvFiles
from dishlake.sources.csv_names import explode_headers

# Ordered from narrowest to widest; each numeric type also accepts values of the preceding types.
_TYPES = ("int", "bigint", "double", "timestamp_ntz", "string")
_WIDEST_NUMBER = _TYPES.index("double")


def _narrowest_type_index(cell: Column) -> Column:
    """Return the index in ``_TYPES`` of the narrowest type that fits the cell."""
    # Overflowing casts are slow, so check the 32-bit range on the parsed 64-bit value.
    overflows_int = ~F.shiftright(parse_cell(cell, "bigint"), 31).isin(0, -1)
    return F.coalesce(
        _TYPES.index("int") + overflows_int.cast("int"),
        F.when(matches_type_format(cell, "double"), _TYPES.index("double"))
        .when(
            parse_cell(cell, "timestamp_ntz").isNotNull(), _TYPES.index("timestamp_ntz")
        )
        .otherwise(_TYPES.index("string")),
    )


def _common_type(min_index: Column, max_index: Column) -> Column:
    is_compatible = (max_index <= _WIDEST_NUMBER) | (min_index == max_index)
    return F.when(is_compatible, F.lit(list(_TYPES))[max_index]).otherwise("string")


def _summarize_columns(csv: CsvFiles) -> DataFrame:
    """Return the non-empty cell count and the min and max type index for each column of each file."""
    type_counts_df = (
        csv.records()
        .select("file_path", F.posexplode_outer("cells").alias("position", "cell"))
        .filter(F.col("cell") != "")
        .groupBy(
            "file_path", "position", _narrowest_type_index(F.col("cell")).alias("kind")
        )
        .count()
    )
    return (
        explode_headers(csv)
        .join(type_counts_df, ["file_path", "position"], "left")
        .groupBy("file_path", "position", "name")
        .agg(
            F.sum("count").alias("filled"),
            F.min("kind").alias("least"),
            F.max("kind").alias("most"),
        )
    )


def infer_types_by_file(csv: CsvFiles) -> DataFrame:
    """Infer column types per file to reveal schema drift between drops.

    A column gets the first of int, bigint, double, timestamp and string that fits all its
    non-empty cells, so a single outlier widens the type.
    """
    data_type = _common_type(F.col("least"), F.col("most"))
    return _summarize_columns(csv).select(
        "file_path",
        (F.col("position") + 1).alias("column_no"),
        F.nullif("name", F.lit("")).alias("column_name"),
        F.coalesce("filled", F.lit(0)).alias("filled_cells"),
        F.replace(data_type, F.lit("timestamp_ntz"), F.lit("timestamp")).alias(
            "inferred_type"
        ),
    )


def infer_schema(csv: CsvFiles) -> Schema:
    """Infer a merged schema that maps each exact header name to its common type across all files."""
    data_type = _common_type(F.min("least"), F.max("most")).alias("kind")
    grouped = _summarize_columns(csv).filter(F.col("name") != "").groupBy("name")
    columns_df = grouped.agg(data_type, F.min("position").alias("position")).orderBy(
        "position", "name"
    )
    return {column.name: column.kind for column in columns_df.collect()}
