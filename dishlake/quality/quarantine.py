"""Quarantine malformed CSV lines and invalid orders with failure reasons instead of dropping them."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishlake import schemas
from dishlake.errors import ReconciliationError
from dishlake.functions.cells import is_well_quoted, parse_cell
from dishlake.functions.orders import is_delivered
from dishlake.operators.joins import lookup_join
from dishlake.sources import files
from dishlake.sources.csv_files import CsvFiles, bind_cells_by_header, header_positions
from dishlake.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The stored rows of ``<folder>/outcome=accepted`` and ``<folder>/outcome=quarantined``."""

    accepted: DataFrame
    quarantined: DataFrame


def load_with_quarantine(
    lines: DataFrame, output_dir: str, schema: schemas.Schema = schemas.ORDERS
) -> ValidationResult:
    """Write archived CSV lines as typed rows, quarantining invalid lines with their location and reason.

    The reason is the first of repeated_header, bad_quoting, too_few_cells, too_many_cells and
    bad_value that applies; ``bad_column`` names the first malformed cell in schema order.
    """
    csv = CsvFiles.from_lines(lines)
    cells = bind_cells_by_header(schema)
    records = csv.records(
        positions=header_positions(schema),
        header_line=F.col("line"),
        width=F.size("header"),
    ).withColumns(
        {name: parse_cell(cell, schema[name]) for name, cell in cells.items()}
    )

    first_bad_column = F.coalesce(
        *(
            F.when((cell != "") & F.col(name).isNull(), name)
            for name, cell in cells.items()
        )
    )
    reason = (
        F.when(F.col("line") == F.col("header_line"), "repeated_header")
        .when(~is_well_quoted(F.col("line")), "bad_quoting")
        .when(F.size("cells") < F.col("width"), "too_few_cells")
        .when(F.size("cells") > F.col("width"), "too_many_cells")
        .when(first_bad_column.isNotNull(), "bad_value")
    )
    is_invalid = F.col("reason").isNotNull()
    validated = records.withColumn("reason", reason).select(
        "file_path",
        "line_no",
        F.when(is_invalid, F.col("line")).alias("line"),
        "reason",
        F.when(F.col("reason") == "bad_value", first_bad_column).alias("bad_column"),
        *schema,
    )
    accepted, quarantined = _write_by_outcome(validated, is_invalid, output_dir)
    result = ValidationResult(
        accepted.drop("line", "reason", "bad_column"), quarantined.drop(*schema)
    )
    check_record_counts(csv, result)
    return result


def check_record_counts(csv: CsvFiles, result: ValidationResult) -> None:
    """Raise unless each file's record count equals its accepted plus quarantined row counts."""
    written = result.accepted.select("file_path").union(
        result.quarantined.select("file_path")
    )
    mismatch = (
        csv.headers.select("file_path", "records")
        .union(written.withColumn("records", F.lit(-1)))
        .groupBy("file_path")
        .agg(F.sum("records").alias("missing"))
        .filter(F.col("missing") != 0)
        .first()
    )
    if mismatch:
        raise ReconciliationError(
            f"accepted and faulty lines do not add up: {mismatch.asDict()}"
        )


def build_order_rules() -> dict[str, Column]:
    """Return each validation rule's failure condition, in the order reasons are reported."""
    order_ts = F.col("order_ts")
    delivered_ts = F.col("delivered_ts")
    return {
        "missing_id": F.col("order_id").isNull(),
        "repeated_id": F.col("_repeated"),
        "unknown_restaurant": F.col("_listed").isNull(),
        "missing_time": order_ts.isNull() | (is_delivered() & delivered_ts.isNull()),
        "negative_duration": delivered_ts < order_ts,
        "bad_value": F.col("order_value").isNull() | (F.col("order_value") < 0),
        "bad_flag": F.col("late_delivery").isNull()
        | ~F.col("late_delivery").isin(0, 1),
    }


def with_failure_reasons(
    orders: DataFrame, restaurants: DataFrame, deduplicated: bool = False
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the validation rules each order fails.

    If ``deduplicated`` is set, the duplicate id check is skipped and ``orders`` is evaluated only once.
    """
    schemas.require_columns(orders, schemas.ORDER_STATE, "orders")
    schemas.require_columns(restaurants, ["restaurant_id"], "restaurants")
    if deduplicated:
        flagged = orders.withColumn("_repeated", F.lit(False))
    else:
        duplicate_flags = orders.groupBy("order_id").agg(
            (F.count("*") > 1).alias("_repeated")
        )
        flagged = lookup_join(
            orders, materialize(duplicate_flags.filter("_repeated")), ["order_id"]
        )
    known_ids = restaurants.select(
        "restaurant_id", F.lit(True).alias("_listed")
    ).distinct()
    flagged = lookup_join(
        flagged, known_ids, ["restaurant_id"], count_on=orders, salted=not deduplicated
    )
    failed_rules = (
        F.when(is_violated, name) for name, is_violated in build_order_rules().items()
    )
    return flagged.select(
        *orders.columns, F.concat_ws(",", *failed_rules).alias("reasons")
    )


def validate_orders(
    orders: DataFrame, restaurants: DataFrame, output_dir: str
) -> ValidationResult:
    """Write valid orders, and quarantine invalid ones with all their columns and failure reasons.

    Logs the failure count per rule, and raises if the output and input row counts differ.
    """
    accepted, quarantined = _write_by_outcome(
        with_failure_reasons(orders, restaurants), F.col("reasons") != "", output_dir
    )
    log.info("orders per broken rule: %s", count_by_rule(quarantined))
    output_count = accepted.union(quarantined).count()
    input_count = orders.count()
    if output_count != input_count:
        raise ReconciliationError(
            f"{input_count} orders were validated, but {output_count} were stored"
        )
    return ValidationResult(accepted.drop("reasons"), quarantined)


def count_by_rule(quarantined: DataFrame) -> dict[str, int]:
    """Count the quarantined orders that fail each rule."""
    counts = (
        F.count_if(F.find_in_set(F.lit(name), "reasons") > 0).alias(name)
        for name in build_order_rules()
    )
    return quarantined.agg(*counts).first().asDict()


def _write_by_outcome(
    df: DataFrame, is_invalid: Column, output_dir: str
) -> list[DataFrame]:
    """Write both outcome partitions in one job, so the input is evaluated once and they commit together."""
    files.require_replaceable(df.sparkSession, output_dir, "outcome=")
    df = df.withColumn(
        "outcome", F.when(is_invalid, "quarantined").otherwise("accepted")
    )
    writer = df.write.partitionBy("outcome").option("partitionOverwriteMode", "static")
    writer.parquet(output_dir, mode="overwrite")
    written = df.sparkSession.read.schema(df.schema).parquet(output_dir)
    return [
        written.filter(F.col("outcome") == outcome).drop("outcome")
        for outcome in ("accepted", "quarantined")
    ]
