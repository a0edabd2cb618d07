"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession

from starclean import domain
from starclean.catalogue import find_queries
from starclean.jobs import clean_layer
from starclean.jobs.crawl import run_crawl_ingest
from starclean.jobs.export import run_quote_export
from starclean.jobs.load_quotes import run_quote_load
from starclean.jobs.soft_delete import TypeMergeMode, run_soft_delete
from starclean.jobs.table_check import run_table_check
from starclean.schemas import CLEANED_TABLES
from starclean.session import build_session
from starclean.sources.database import Database
from starclean.sources.warehouse import Warehouse
from starclean.streaming import appends, upserts
from starclean.streaming.facts import (
    FactCleaner,
    start_fact_stream,
    start_from_watermark,
    start_table_poll,
)
from starclean.streaming.sources import Trigger, read_landing_stream

PASSWORD_ENV_VAR = "STARCLEAN_DB_PASSWORD"

# Streams other than the main fact stream: name -> (start function, source table).
STREAMS = {
    "land-facts": (appends.start_landing, "price_fact"),
    "repoint-facts": (appends.start_remapping, "price_fact"),
    "recent-facts": (start_from_watermark, "price_fact"),
    "price-alerts": (appends.start_alerts, "price_fact"),
    "load-metrics": (upserts.start_load_metrics, "price_fact"),
    "upsert-types": (upserts.start_type_upserts, "type_snapshots"),
    "ingest-quotes": (upserts.start_quote_ingest, "landed_responses"),
}

log = logging.getLogger(__name__)


def _database(args: argparse.Namespace) -> Database:
    return Database(
        args.jdbc_url,
        args.user,
        os.environ.get(PASSWORD_ENV_VAR),
        args.schema,
        args.readers,
        args.writers,
        table_names=dict(pair.split("=", 1) for pair in args.table),
        options=dict(pair.split("=", 1) for pair in args.jdbc_option),
        driver_class=args.driver_class,
    )


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(
        spark, _database(args) if args.jdbc_url else args.input, args.output
    )
    if getattr(args, "adopt_marks", False):
        warehouse.adopt_raw_marks()
    return warehouse


def _get_target_database(args: argparse.Namespace) -> Database | None:
    if args.in_database and not args.jdbc_url:
        raise SystemExit("--in-database needs --jdbc-url")
    return _database(args) if args.in_database else None


def _daily_options(args: argparse.Namespace) -> dict:
    return {
        "job_name": args.job_name,
        "lookback": args.lookback_hours,
        "snapshots": args.snapshots,
    }


def _cmd_clean_layer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally publish clean locations, products and facts without modifying the raw tables."""
    clean_layer.run_clean_layer(
        _build_warehouse(spark, args),
        args.merge_types,
        target=_get_target_database(args),
        **_daily_options(args),
    )


def _cmd_soft_delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a writable copy of the tables in place, soft-deleting invalid facts."""
    run_soft_delete(
        _build_warehouse(spark, args), args.merge_types, **_daily_options(args)
    )


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the clean facts up to date by streaming from a landing directory or polling the raw fact table."""
    warehouse = _build_warehouse(spark, args)
    trigger = Trigger(args.interval, args.once)
    cleaner = FactCleaner(
        warehouse,
        args.clean_all,
        args.merge_types,
        args.job_name,
        args.landing,
        _get_target_database(args),
    )
    if args.landing:
        start_fact_stream(
            cleaner, read_landing_stream(spark, args.landing, "price_fact"), trigger
        ).awaitTermination()
    else:
        start_table_poll(
            cleaner, trigger, args.start, args.lookback_hours
        ).awaitTermination()


def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the named stream on the files in a landing directory."""
    start_stream, source_table = STREAMS[args.name]
    warehouse = _build_warehouse(spark, args)
    start_stream(
        warehouse,
        read_landing_stream(spark, args.landing, source_table),
        Trigger(args.interval, args.once),
    ).awaitTermination()


def _cmd_crawl_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive landed daily responses and advance the feed cursors."""
    run_crawl_ingest(_build_warehouse(spark, args), args.start, args.end)


def _cmd_export_quotes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten a directory of daily JSON documents to CSV."""
    run_quote_export(spark, args.input, args.output, args.json_arrays)


def _cmd_load_quotes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the archive's closing quotes into the star schema."""
    run_quote_load(_build_warehouse(spark, args))


def _cmd_check_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count and preview every raw table and its corresponding clean table."""
    run_table_check(_build_warehouse(spark, args)).show(truncate=False)


def _cmd_to_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy published tables into a database, each in one transaction."""
    warehouse = _build_warehouse(spark, args)
    for name in args.tables:
        log.info(
            "published %d rows to %s",
            _database(args).publish(warehouse.table(name).read(), name),
            name,
        )


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query and publish the result as a table of the same name."""
    query = find_queries()[args.name]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.input, args.output)
        if writes_tables
        else query(spark, args.input)
    )
    Warehouse(spark, args.input, args.output).publish(args.name, result_df).show(
        truncate=False
    )


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _add_database_args(
    parser: argparse.ArgumentParser, url_group, required: bool = False
) -> None:
    url_group.add_argument(
        "--jdbc-url",
        required=required,
        help=f"the database; set {PASSWORD_ENV_VAR} to log in",
    )
    parser.add_argument("--user", help="the database user")
    parser.add_argument("--schema", help="the database schema that holds the tables")
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="OURS=THEIRS",
        help="a table's database name",
    )
    parser.add_argument(
        "--driver-class", help="the JDBC class, if the address does not tell it"
    )
    parser.add_argument(
        "--readers",
        type=int,
        default=Database.readers,
        help="connections that read at a time",
    )
    parser.add_argument(
        "--writers",
        type=int,
        default=Database.writers,
        help="connections that write at a time",
    )
    parser.add_argument(
        "--jdbc-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a JDBC source option",
    )


def _add_warehouse_args(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="the folder of raw Parquet tables")
    _add_database_args(parser, source_group)
    parser.add_argument(
        "--output",
        required=True,
        help="the folder of published tables, snapshots and progress",
    )


def _add_watermark_args(
    parser: argparse.ArgumentParser, job_name: str, lookback: timedelta
) -> None:
    parser.add_argument(
        "--job-name",
        default=job_name,
        help="whose progress mark to use (default: %(default)s)",
    )
    parser.add_argument(
        "--lookback-hours",
        type=_parse_hours,
        default=lookback,
        help="how far to re-read before the mark",
    )
    parser.add_argument(
        "--adopt-marks",
        action="store_true",
        help="continue from the marks among the raw tables",
    )


def _add_target_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--in-database",
        action="store_true",
        help="keep the clean tables and the mark in the database",
    )


def _add_trigger_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        type=int,
        default=60,
        help="seconds between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--once",
        action="store_true",
        help="stop when all rows that have arrived are processed",
    )


def _add_command(
    commands, name: str, handler: Callable, on_warehouse: bool = True
) -> argparse.ArgumentParser:
    parser = commands.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    if on_warehouse:
        _add_warehouse_args(parser)
    return parser


def _add_daily_commands(commands) -> None:
    clean_layer_parser = _add_command(commands, "clean-layer", _cmd_clean_layer)
    _add_watermark_args(clean_layer_parser, clean_layer.JOB_NAME, domain.LOOKBACK)
    clean_layer_parser.add_argument(
        "--merge-types",
        action="store_true",
        help="merge products that are equal after cleaning",
    )
    _add_target_args(clean_layer_parser)

    soft_delete_parser = _add_command(commands, "soft-delete", _cmd_soft_delete)
    _add_watermark_args(soft_delete_parser, domain.DAILY_JOB, domain.LOOKBACK)
    soft_delete_parser.add_argument(
        "--merge-types",
        nargs="?",
        type=TypeMergeMode,
        choices=list(TypeMergeMode),
        const=TypeMergeMode.EXACT,
        default=TypeMergeMode.NONE,
        help="merge equal products, or with 'fuzzy' all of similar names",
    )
    for job_parser in (clean_layer_parser, soft_delete_parser):
        job_parser.add_argument(
            "--no-snapshots",
            dest="snapshots",
            action="store_false",
            help="skip the CSV snapshots",
        )


def _add_streaming_commands(commands) -> None:
    stream_parser = _add_command(commands, "stream", _cmd_stream)
    _add_watermark_args(stream_parser, domain.STREAM_JOB, timedelta(0))
    _add_trigger_args(stream_parser)
    _add_target_args(stream_parser)
    stream_parser.add_argument(
        "--landing",
        help="the folder in which fact files land; without it the raw table is polled",
    )
    stream_parser.add_argument(
        "--clean-all",
        action="store_true",
        help="clean both dimensions too, and use their mappings",
    )
    stream_parser.add_argument(
        "--merge-types",
        action="store_true",
        help="with --clean-all, merge products that are equal",
    )
    stream_parser.add_argument(
        "--start",
        choices=("earliest", "latest"),
        default="earliest",
        help="where a first poll starts",
    )

    watch_parser = _add_command(commands, "watch", _cmd_watch)
    _add_trigger_args(watch_parser)
    watch_parser.add_argument("name", choices=STREAMS)
    watch_parser.add_argument(
        "--landing", required=True, help="the folder in which files land"
    )
    watch_parser.set_defaults(adopt_marks=True)


def _add_feed_commands(commands) -> None:
    crawl_parser = _add_command(commands, "crawl-ingest", _cmd_crawl_ingest)
    crawl_parser.add_argument(
        "--start",
        type=date.fromisoformat,
        default=domain.CRAWL_START,
        help="a new feed's first day",
    )
    crawl_parser.add_argument(
        "--end",
        type=date.fromisoformat,
        default=date.today(),
        help="the last day (default: today)",
    )

    export_parser = _add_command(
        commands, "export-quotes", _cmd_export_quotes, on_warehouse=False
    )
    export_parser.add_argument(
        "--input", required=True, help="the folder of JSON files"
    )
    export_parser.add_argument(
        "--output", required=True, help="the folder of the export"
    )
    export_parser.add_argument(
        "--json-arrays",
        action="store_true",
        help="each file is one array, not one document per line",
    )

    _add_command(commands, "load-quotes", _cmd_load_quotes)


def _add_table_commands(commands) -> None:
    _add_command(commands, "check-tables", _cmd_check_tables)

    to_database_parser = _add_command(
        commands, "to-database", _cmd_to_database, on_warehouse=False
    )
    _add_database_args(to_database_parser, to_database_parser, required=True)
    to_database_parser.add_argument(
        "--output", required=True, help="the folder of published tables"
    )
    to_database_parser.add_argument(
        "tables", nargs="*", default=[f"{name}_clean" for name in CLEANED_TABLES]
    )

    query_parser = _add_command(commands, "query", _cmd_query, on_warehouse=False)
    query_parser.add_argument(
        "name",
        choices=sorted(find_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--input", required=True, help="the folder of raw Parquet tables"
    )
    query_parser.add_argument(
        "--output", required=True, help="the folder of published tables"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starclean", description="Clean and maintain a warehouse of gold prices."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for add_commands in (
        _add_daily_commands,
        _add_streaming_commands,
        _add_feed_commands,
        _add_table_commands,
    ):
        add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starclean").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
