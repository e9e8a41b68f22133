"""The command line. Every location is a path or a URI that Spark can reach."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dishlake import schemas
from dishlake.maintenance.backfill import backfill_from_silver
from dishlake.maintenance.cleaned_run import CleanedRun
from dishlake.maintenance.compaction import TARGET_FILE_BYTES, compact
from dishlake.maintenance.corrections import merge_corrections
from dishlake.maintenance.drops import DropLoader
from dishlake.plans import bronze, full_run
from dishlake.plans.bronze import Columns
from dishlake.plans.gold import DEFAULT_RULES, Rules
from dishlake.plans.publish import GOLD_TABLE, PublishedGold, to_published_schema
from dishlake.quality.quarantine import load_with_quarantine
from dishlake.registry import discover_queries
from dishlake.reports.suite import REPORTS, run_report, refresh_reports
from dishlake.session import build_session
from dishlake.sources.inputs import Inputs
from dishlake.sources.line_archive import archive_lines
from dishlake.sources.partitioned import PartitionedTable
from dishlake.streaming.incidents import LateIncidents
from dishlake.streaming.landing import CsvDropsToSilver, EventLanding
from dishlake.streaming.order_tracking import OrderStates, OverdueAlerts
from dishlake.streaming.sales import CityLeaderboard, LiveGold
from dishlake.streaming.status_windows import StatusWindows

_ENRICHING_STREAMS = {"silver": CsvDropsToSilver, "gold": LiveGold}
_NON_ENRICHING_STREAMS = {
    "leaderboard": CityLeaderboard,
    "incidents": LateIncidents,
    "events": EventLanding,
    "order-states": OrderStates,
    "overdue": OverdueAlerts,
    "status-windows": StatusWindows,
}

_PATH_ARG_HELP = {
    "orders": "order CSV file, glob or folder",
    "restaurants": "restaurant CSV file, glob or folder",
    "corrections": "Parquet log of order fixes",
    "silver": "folder of the enriched orders",
    "gold": "folder of the daily restaurant metrics",
    "quarantine": "folder for the orders that are set aside",
    "table": "folder of a table partitioned by dt",
    "output": "folder for the results, replacing the last ones",
    "inbox": "folder in which new files land",
    "folder": "folder for the stream's tables and checkpoint",
    "data-dir": "folder of the raw Parquet tables",
}


def _run(spark: SparkSession, args: Namespace) -> None:
    """Replace silver and gold from the order and restaurant CSV files."""
    locations = full_run.Locations(
        args.orders, args.restaurants, args.silver, args.gold
    )
    full_run.run(
        spark,
        locations,
        _build_rules(args),
        columns=args.columns,
        keep_other_days=args.keep_other_days,
    )


def _run_cleaned(spark: SparkSession, args: Namespace) -> None:
    """Replace silver and gold by the raw orders deduplicated, corrected and validated."""
    inputs = Inputs(spark, args.data_dir)
    job = CleanedRun(
        *_get_layer_tables(spark, args), args.quarantine, _build_rules(args)
    )
    job.run(
        inputs.orders, inputs.corrections, inputs.restaurants, inputs.restaurant_changes
    )


def _load_drops(spark: SparkSession, args: Namespace) -> None:
    """Add the files in dt=<day> folders to silver and gold, without opening those loaded before."""
    loader = DropLoader(*_get_layer_tables(spark, args), _build_rules(args))
    new = loader.new_files(args.orders)
    if stray := new.filter("drop_date IS NULL").first():
        raise ValueError(
            f"{stray.file_path} belongs to no drop, since it lies in no dt=<day> folder"
        )
    loader.load_files(new, _load_restaurants(spark, args), args.columns)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of gold days from silver, leaving the other days as they are."""
    backfill_from_silver(
        *_get_layer_tables(spark, args), args.first, args.last, _build_rules(args)
    )


def _merge_corrections(spark: SparkSession, args: Namespace) -> None:
    """Apply a log of order fixes to silver, and rebuild the affected days of gold."""
    corrections = spark.read.schema(schemas.to_ddl(schemas.ORDER_CORRECTIONS)).parquet(
        args.corrections
    )
    merge_corrections(
        corrections,
        _load_restaurants(spark, args),
        *_get_layer_tables(spark, args),
        _build_rules(args),
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge each day's small files into few large ones."""
    compact(PartitionedTable(spark, args.table), args.file_mb * 1024**2)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Load order CSV files strictly, setting each faulty line aside with its reason."""
    load_with_quarantine(
        archive_lines(spark, args.orders), args.output
    ).quarantined.show(truncate=False)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Declare gold in the catalog unless it is declared, and discover its days."""
    PublishedGold(
        PartitionedTable(spark, args.gold), args.database, args.name
    ).declare()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print one of the standard reports."""
    run_report(args.name, PartitionedTable(spark, args.gold)).show(
        args.rows, truncate=False
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Print the result of your own SQL over gold, which it sees as daily_restaurant_metrics."""
    gold = PartitionedTable(spark, args.gold)
    to_published_schema(gold.read()).createOrReplaceTempView(GOLD_TABLE)
    if args.database:
        PublishedGold(gold, args.database).declare()
    spark.sql(args.statement).show(args.rows, truncate=False)


def _refresh_reports(spark: SparkSession, args: Namespace) -> None:
    """Store all the standard reports, each in a folder of its own."""
    refresh_reports(
        to_published_schema(PartitionedTable(spark, args.gold).read()), args.output
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    if args.name in _ENRICHING_STREAMS:
        job = _ENRICHING_STREAMS[args.name](
            spark, args.folder, _load_restaurants(spark, args)
        )
    else:
        job = _NON_ENRICHING_STREAMS[args.name](spark, args.folder)
    job.run(
        job.feed(args.inbox), **({"processingTime": args.every} if args.every else {})
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on the raw tables, and print or save its result."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _build_rules(args: Namespace) -> Rules:
    return Rules(args.status, args.late_after_mins)


def _get_layer_tables(
    spark: SparkSession, args: Namespace
) -> tuple[PartitionedTable, PartitionedTable]:
    return PartitionedTable(spark, args.silver), PartitionedTable(spark, args.gold)


def _load_restaurants(spark: SparkSession, args: Namespace) -> DataFrame:
    return bronze.load_restaurants(spark, args.restaurants).parsed_once().rows


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dishlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(action: Callable, *locations: str) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(action=action)
        for location in locations:
            sub.add_argument(
                f"--{location}", required=True, help=_PATH_ARG_HELP[location]
            )
        if "silver" in locations:
            sub.add_argument(
                "--status", default=DEFAULT_RULES.status, help="status of a sale"
            )
            sub.add_argument(
                "--late-after-mins",
                type=float,
                help="go by the clock instead of the flag",
            )
        return sub

    def column_option(
        sub: argparse.ArgumentParser, flag: str, columns: Columns, text: str
    ) -> None:
        sub.add_argument(
            flag,
            dest="columns",
            action="store_const",
            const=columns,
            default=Columns.DECLARED,
            help=text,
        )

    run = command(_run, "orders", "restaurants", "silver", "gold")
    run.add_argument(
        "--keep-other-days",
        action="store_true",
        help="replace only the orders' own days",
    )
    column_option(
        run, "--infer-types", Columns.INFERRED, "keep all columns, typed by content"
    )
    for loading in (
        run,
        command(_load_drops, "orders", "restaurants", "silver", "gold"),
    ):
        column_option(
            loading,
            "--all-columns",
            Columns.ALL,
            "also keep undeclared columns, as text",
        )
    command(_run_cleaned, "data-dir", "silver", "gold", "quarantine")
    backfill = command(_backfill, "silver", "gold")
    for end in ("first", "last"):
        backfill.add_argument(
            f"--{end}", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
        )
    command(_merge_corrections, "corrections", "restaurants", "silver", "gold")
    compaction = command(_compact, "table")
    compaction.add_argument("--file-mb", type=int, default=TARGET_FILE_BYTES // 1024**2)
    command(_quarantine, "orders", "output")
    publish = command(_publish, "gold")
    publish.add_argument("--database", required=True)
    publish.add_argument("--name", default=GOLD_TABLE)
    report = command(_report, "gold")
    report.add_argument("name", choices=REPORTS)
    sql = command(_sql, "gold")
    sql.add_argument("statement")
    sql.add_argument("--database", help="also publish gold in this database first")
    command(_refresh_reports, "gold", "output")
    stream = command(_stream, "inbox", "folder")
    stream.add_argument("name", choices=[*_ENRICHING_STREAMS, *_NON_ENRICHING_STREAMS])
    stream.add_argument(
        "--restaurants", help=_PATH_ARG_HELP["restaurants"] + "; for silver and gold"
    )
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    query = command(_query, "data-dir")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("--save", help="new folder for the result as Parquet")
    for printing in (report, sql, query):
        printing.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )
    commands.add_parser(
        "list", help="Name the ready-made queries and say what each is for."
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A session that was already running is used and left running."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    if (
        args.command == "stream"
        and args.name in _ENRICHING_STREAMS
        and not args.restaurants
    ):
        parser.error(f"the {args.name} stream needs --restaurants")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dishlake").setLevel(logging.INFO)
    borrowed = SparkSession.getActiveSession()
    spark = borrowed or build_session(f"dishlake {args.command}")
    try:
        args.action(spark, args)
    finally:
        if not borrowed:
            spark.stop()
