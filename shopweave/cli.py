"""Command line entry points, for ``python -m shopweave`` or spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopweave.analytics import queries as analytics
from shopweave.functions.dates import run_stamp
from shopweave.functions.scoring import HIGH_VALUE_AMOUNT
from shopweave.models import queries as models
from shopweave.plans.customer import job as customer_job
from shopweave.plans.customer import publish
from shopweave.plans.customer import queries as customer
from shopweave.plans.customer.curate import preview
from shopweave.plans.customer.merge import CustomerMerge
from shopweave.plans.ingest import queries as ingest
from shopweave.plans.ingest.warehouse import table_inventory, set_up_warehouse
from shopweave.plans.retail import job as retail_job
from shopweave.plans.retail import queries as retail
from shopweave.plans.retail.extracts import (
    ExtractLoader,
    combine_as_csv,
    union_extracts,
)
from shopweave.quality import queries as quality
from shopweave.schemas import ENGAGEMENT_DELIVERY, WEB_DELIVERY
from shopweave.session import build_session
from shopweave.sinks.buckets import DEFAULT_BUCKETS
from shopweave.sinks.catalog import ensure_database, qualified
from shopweave.sinks.compaction import TableCompactor
from shopweave.sources.payloads import fetch_payloads, successful_calls
from shopweave.sources.retail_csv import read_trusted_csv
from shopweave.sources.tables import stream_records
from shopweave.sources.text_files import stream_lines
from shopweave.streaming import queries as streaming
from shopweave.streaming.control import Progress, await_all
from shopweave.streaming.customers import keep_table_current
from shopweave.streaming.retail import ingest_csv_lines

Options = argparse.Namespace
Command = argparse.ArgumentParser


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public queries by name. Each reads a data directory and returns a DataFrame."""
    return {
        name: func
        for module in (customer, retail, ingest, quality, analytics, models, streaming)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and func.__annotations__["return"] == "DataFrame"
        and not name.startswith("_")
    }


def _add_table_options(
    command: Command, database: str, table: str | None = None
) -> None:
    command.add_argument("--database", default=database)
    if table:
        command.add_argument("--table", default=table)
    command.add_argument(
        "--no-metastore",
        dest="metastore",
        action="store_false",
        help="do not turn on Hive support; use whichever catalog the session has",
    )


def _add_stream_options(command: Command) -> None:
    add = command.add_argument
    add("--state-dir", required=True, help="saved progress; reuse it to resume")
    add("--files-per-batch", type=int, default=1000)
    add(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )


def _add_bucket_option(command: Command) -> None:
    help_text = "customer buckets of a new state; about one per 500 MB that the table will grow to"
    command.add_argument("--buckets", type=int, default=DEFAULT_BUCKETS, help=help_text)


def _add_multiline_option(command: Command) -> None:
    help_text = (
        "fields hold line breaks, so each file is read by one task; damage is an error"
    )
    command.add_argument("--multiline", action="store_true", help=help_text)


def _build_customer_merge(spark: SparkSession, options: Options) -> CustomerMerge:
    return CustomerMerge(
        spark, options.state_dir, options.database, options.table, options.buckets
    )


def _customers_options(command: Command) -> None:
    add = command.add_argument
    add(
        "--web",
        required=True,
        help="landed web JSON, or with --url the folder to land it in",
    )
    add(
        "--url",
        action="append",
        help="API address to fetch and land first; may be repeated",
    )
    add(
        "--whole-files",
        action="store_true",
        help="each web file is one body, such as an array",
    )
    add("--engagement", required=True, help="folder of engagement JSON Lines files")
    add("--staging-dir", required=True)
    add("--high-value-amount", type=float, default=HIGH_VALUE_AMOUNT)
    add(
        "--run-time",
        type=datetime.fromisoformat,
        help="load timestamp in UTC; default now",
    )
    add(
        "--resume",
        action="store_true",
        help="reuse the finished stages of that --run-time",
    )
    add(
        "--state-dir",
        help="leave the state here that merge and stream-customers carry on from",
    )
    _add_bucket_option(command)
    _add_table_options(command, publish.DEFAULT_DATABASE, publish.DEFAULT_TABLE)


def _customers(spark: SparkSession, options: Options) -> None:
    """Build the curated customer table from raw JSON."""
    if options.resume and not options.run_time:
        raise SystemExit("--resume needs the --run-time of the run that stopped")
    payloads = None
    if options.url:
        api_requests = spark.createDataFrame(
            list(enumerate(options.url)), "payload_id bigint, url string"
        )
        payloads = fetch_payloads(api_requests)
        if successful_calls(payloads).count() < len(options.url):
            raise SystemExit(
                "not every call succeeded; the landing and the table are unchanged"
            )
    job = customer_job.CustomerJob(
        spark,
        options.staging_dir,
        options.database,
        options.table,
        run_stamp(options.run_time),
        options.resume,
        options.high_value_amount,
        options.state_dir,
        options.buckets,
    )
    published = job.run_from_json(
        options.web, options.engagement, payloads, options.whole_files
    )
    preview(published).show()


def _merge_options(command: Command) -> None:
    add = command.add_argument
    add("--batch", required=True, help="a name for the batch; a merged one is skipped")
    add("--web", required=True, help="Parquet web records with record_id and pulled_at")
    add("--engagement", required=True, help="Parquet engagement records")
    add(
        "--state-dir",
        required=True,
        help="the same folder for every batch of the table",
    )
    _add_bucket_option(command)
    _add_table_options(command, publish.DEFAULT_DATABASE, publish.DEFAULT_TABLE)


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge a batch of web and engagement records into the curated customer table."""
    web = spark.read.parquet(options.web)
    logs = spark.read.parquet(options.engagement)
    _build_customer_merge(spark, options).merge(options.batch, web, logs)


def _stream_customers_options(command: Command) -> None:
    command.add_argument(
        "--web", required=True, help="folder in which Parquet web records arrive"
    )
    command.add_argument(
        "--engagement", required=True, help="the same for engagement records"
    )
    _add_stream_options(command)
    _add_bucket_option(command)
    _add_table_options(command, publish.DEFAULT_DATABASE, publish.DEFAULT_TABLE)


def _stream_customers(spark: SparkSession, options: Options) -> None:
    """Merge streaming records into the curated customer table."""
    web = stream_records(spark, options.web, WEB_DELIVERY, options.files_per_batch)
    logs = stream_records(
        spark, options.engagement, ENGAGEMENT_DELIVERY, options.files_per_batch
    )
    stream_config = Progress(spark, f"{options.state_dir}/progress", options.interval)
    await_all(
        keep_table_current(
            web, logs, _build_customer_merge(spark, options), stream_config
        )
    )


def _retail_options(command: Command) -> None:
    add = command.add_argument
    add("--source", required=True, help="CSV file or folder")
    add(
        "--by-header",
        action="store_true",
        help="match each file's columns by name, not position",
    )
    _add_multiline_option(command)
    add("--export-dir", required=True)
    add("--single-file", action="store_true", help="export one CSV file")
    add("--staging-dir", required=True)
    _add_table_options(command, retail_job.DEFAULT_DATABASE, retail_job.DEFAULT_TABLE)


def _retail(spark: SparkSession, options: Options) -> None:
    """Build the retail table and its CSV export."""
    job = retail_job.RetailJob(
        spark,
        options.export_dir,
        options.staging_dir,
        options.database,
        options.table,
        options.single_file,
    )
    if options.multiline:
        job.run(read_trusted_csv(spark, options.source, multiline=True))
    else:
        job.run_from_csv(options.source, options.by_header)


def _append_options(command: Command) -> None:
    add = command.add_argument
    add(
        "extracts",
        nargs="+",
        help="CSV file or folder of each extract; loaded ones are skipped",
    )
    add(
        "--ledger-dir",
        required=True,
        help="the same folder for every load of the table",
    )
    _add_multiline_option(command)
    _add_table_options(command, retail_job.DEFAULT_DATABASE, retail_job.DEFAULT_TABLE)


def _append(spark: SparkSession, options: Options) -> None:
    """Append retail extracts to a table, deduplicating overlapping rows."""
    loader = ExtractLoader(spark, options.ledger_dir, options.database, options.table)
    for path in options.extracts:
        loader.load(path, read_trusted_csv(spark, path, options.multiline))


def _stream_retail_options(command: Command) -> None:
    command.add_argument(
        "--source", required=True, help="folder in which CSV files arrive"
    )
    command.add_argument("--quarantine-dir", required=True)
    _add_stream_options(command)
    _add_table_options(command, retail_job.DEFAULT_DATABASE, retail_job.DEFAULT_TABLE)


def _stream_retail(spark: SparkSession, options: Options) -> None:
    """Stream retail CSV files into a table, deduplicating rows."""
    ensure_database(spark, options.database)
    table = qualified(options.database, options.table)
    lines = stream_lines(spark, options.source, options.files_per_batch)
    stream_config = Progress(spark, options.state_dir, options.interval)
    await_all(ingest_csv_lines(lines, table, options.quarantine_dir, stream_config))


def _combine_options(command: Command) -> None:
    command.add_argument(
        "extracts", nargs="+", help="CSV file or folder of each extract"
    )
    command.add_argument("--output", required=True)
    _add_multiline_option(command)


def _combine(spark: SparkSession, options: Options) -> None:
    """Combine retail extracts into one CSV data set."""
    extracts = {
        path: read_trusted_csv(spark, path, options.multiline)
        for path in options.extracts
    }
    combine_as_csv(union_extracts(extracts), options.output)


def _warehouse_options(command: Command) -> None:
    command.add_argument(
        "--web", required=True, help="folder of web records as JSON Lines"
    )
    command.add_argument(
        "--engagement", required=True, help="the same for engagement records"
    )
    _add_table_options(command, publish.DEFAULT_DATABASE)


def _warehouse(spark: SparkSession, options: Options) -> None:
    """Register the raw JSON tables and the curated table, and list them."""
    set_up_warehouse(spark, options.web, options.engagement, options.database)
    table_inventory(spark, options.database).show(truncate=False)


def _compact_options(command: Command) -> None:
    add = command.add_argument
    add(
        "--pending-dir",
        required=True,
        help="the same folder for every compaction of the table",
    )
    add("--target-mib", type=int, default=128, help="the size of the new files")
    _add_table_options(command, retail_job.DEFAULT_DATABASE, retail_job.DEFAULT_TABLE)


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact the small files of a partitioned table."""
    table = qualified(options.database, options.table)
    TableCompactor(spark, table, options.pending_dir, options.target_mib << 20).run()


def _query_options(command: Command) -> None:
    queries = get_available_queries()
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )
    add = command.add_argument
    add("name", choices=queries, metavar="name", help="one of those listed below")
    add("--data-dir", required=True, help="folder of source tables")
    add(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )


def _query(spark: SparkSession, options: Options) -> None:
    """Run a job, report or model on a folder of source tables."""
    result = get_available_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


_COMMANDS = {
    "customers": (_customers, _customers_options),
    "merge": (_merge, _merge_options),
    "stream-customers": (_stream_customers, _stream_customers_options),
    "retail": (_retail, _retail_options),
    "append": (_append, _append_options),
    "stream-retail": (_stream_retail, _stream_retail_options),
    "combine": (_combine, _combine_options),
    "warehouse": (_warehouse, _warehouse_options),
    "compact": (_compact, _compact_options),
    "query": (_query, _query_options),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Parsed options expose the subcommand's handler as ``run``."""
    parser = argparse.ArgumentParser(prog="shopweave")
    parser.set_defaults(metastore=False)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, add_options) in _COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        add_options(command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shopweave").setLevel(logging.INFO)
    options.run(build_session(metastore=options.metastore), options)
