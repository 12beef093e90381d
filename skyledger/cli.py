"""CLI for running pipeline stages, maintenance and streams on a warehouse, or any job or report by name."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from skyledger import queries
from skyledger.functions.clock import timestamp_literal, utc_now
from skyledger.functions.naming import new_batch_id
from skyledger.operators.attempts import has_error
from skyledger.operators.batches import collect_batch_ids
from skyledger.operators.documents import filter_batch_files
from skyledger.operators.rules import WEATHER_RULES, RuleSet
from skyledger.plans.check import check_batches
from skyledger.plans.derived import merge_readings, refresh_summary
from skyledger.plans.fetch import fetch_batch
from skyledger.plans.ingest import ingest_files, ingest_responses
from skyledger.plans.load import LoadMode, load_batches
from skyledger.plans.process import process_batches
from skyledger.plans.publish import publish_strict, recover_quarantined
from skyledger.plans.run import resume_batches, run_batches
from skyledger.plans.upkeep import compact
from skyledger.session import build_session
from skyledger.sources import tables
from skyledger.sources.datasets import read_dataset, read_text_files, read_settings_file
from skyledger.sources.warehouse import Warehouse, drop_scratch_warehouses
from skyledger.streaming.jobs import STREAMS
from skyledger.streaming.runner import run_until_caught_up

log = logging.getLogger(__name__)


def _collect(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fetch API responses for every configured location and run all stages on them as a new batch."""
    batch_id = new_batch_id()
    responses = fetch_batch(
        warehouse,
        read_settings_file(warehouse.spark, args.settings),
        batch_id,
        args.url,
    )
    run_batches(
        warehouse, responses, [batch_id], LoadMode.REPLACE, args.gated, args.rules
    )


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the ingest, process, check and load stages on stored responses."""
    responses = read_dataset(warehouse.spark, args.data, "api_responses")
    run_batches(
        warehouse, responses, args.batch_ids or None, args.mode, args.gated, args.rules
    )


def _resume(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Resume every ingested batch, skipping completed phases."""
    resume_batches(warehouse, args.gated, args.rules, args.release)


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest API responses as JSON documents."""
    responses = read_dataset(warehouse.spark, args.data, "api_responses")
    ingest_responses(
        warehouse, responses, args.batch_ids or collect_batch_ids(responses)
    )


def _ingest_files(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest a folder of documents named <city>_weather_<batch id>.json."""
    files = read_text_files(warehouse.spark, args.files, args.batch_ids or None)
    ingest_files(
        warehouse, files, args.batch_ids or collect_batch_ids(filter_batch_files(files))
    )


def _process(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Flatten ingested documents into rows."""
    process_batches(warehouse, args.batch_ids)


def _check(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Validate processed rows, route them to staging or quarantine, and write reports and pass flags."""
    check_batches(
        warehouse,
        warehouse.table(tables.PROCESSED).read(args.batch_ids),
        args.batch_ids,
        args.rules,
    )


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load staged batches into the final table."""
    load_batches(
        warehouse,
        warehouse.table(tables.STAGING).read(),
        args.batch_ids,
        args.mode,
        args.gated,
    )


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish the valid rows of processed batches, fully typed and deduplicated."""
    publish_strict(
        warehouse,
        warehouse.table(tables.PROCESSED).read(args.batch_ids),
        args.batch_ids,
    )


def _recover(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Repair quarantined rows whose only errors are decimal commas or day-first dates."""
    recover_quarantined(warehouse)


def _derive(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Upsert loaded batches into the keyed readings table and refresh the daily summary."""
    final_table = warehouse.table(tables.FINAL)
    merge_readings(warehouse, final_table.read(args.batch_ids))
    refresh_summary(warehouse, final_table.read(), args.batch_ids)


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact the final table into public.weather_by_day, partitioned by day and without exact duplicates."""
    compact(warehouse, warehouse.table(tables.FINAL).read())


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in its dataset's folder."""
    writer = STREAMS[args.job].writer(warehouse, args.data)
    if args.once:
        run_until_caught_up(writer)
    else:
        writer.start().awaitTermination()


def _load_rules_file(path: str) -> RuleSet:
    try:
        return RuleSet.from_config(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_ARGUMENTS = {
    "batches": ("batch_ids", {"nargs": "+", "metavar": "BATCH_ID"}),
    "any_batches": (
        "batch_ids",
        {
            "nargs": "*",
            "metavar": "BATCH_ID",
            "help": "default: every batch in the input",
        },
    ),
    "data": ("--data", {"required": True, "help": "folder that holds the datasets"}),
    "files": ("--files", {"required": True, "help": "folder of JSON documents"}),
    "settings": (
        "--settings",
        {"required": True, "help": "JSON file with api_key and cities"},
    ),
    "url": (
        "--url",
        {
            "required": True,
            "help": "the provider's address, with {api_key} and {coords} in it",
        },
    ),
    "rules": (
        "--rules",
        {
            "type": _load_rules_file,
            "default": WEATHER_RULES,
            "help": "JSON file of quality rules",
        },
    ),
    "gated": (
        "--gated",
        {"action": "store_true", "help": "hold back the batches that failed the check"},
    ),
    "release": (
        "--release",
        {"action": "store_true", "help": "also load the batches that were held back"},
    ),
    "job": ("job", {"choices": STREAMS}),
    "once": (
        "--once",
        {"action": "store_true", "help": "stop when all that has arrived is handled"},
    ),
    "mode": (
        "--append",
        {
            "dest": "mode",
            "action": "store_const",
            "const": LoadMode.APPEND,
            "default": LoadMode.REPLACE,
            "help": "add a batch that was loaded before once more, instead of replacing it",
        },
    ),
}

_WAREHOUSE_COMMANDS = {
    "collect": (_collect, ("settings", "url", "rules", "gated")),
    "run": (_run, ("any_batches", "data", "rules", "mode", "gated")),
    "resume": (_resume, ("rules", "gated", "release")),
    "ingest": (_ingest, ("any_batches", "data")),
    "ingest-files": (_ingest_files, ("any_batches", "files")),
    "process": (_process, ("batches",)),
    "check": (_check, ("batches", "rules")),
    "load": (_load, ("batches", "mode", "gated")),
    "publish": (_publish, ("batches",)),
    "recover": (_recover, ()),
    "derive": (_derive, ("batches",)),
    "compact": (_compact, ()),
    "stream": (_stream, ("job", "data", "once")),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Hourly weather observations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (action, arguments) in _WAREHOUSE_COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the tables"
        )
        subparser.add_argument(
            "--prefix",
            default="",
            help="prefix of the SQL namespaces, one for each warehouse",
        )
        for argument in arguments:
            flag, options = _ARGUMENTS[argument]
            subparser.add_argument(flag, **options)

    subparsers.add_parser(
        "list", help="List the jobs and reports that `query` can run."
    )
    query = subparsers.add_parser(
        "query", help="Run a job or report on a folder of datasets, changing no table."
    )
    query.add_argument("name", choices=queries.by_name(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder that holds the datasets")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show its first rows",
    )
    return parser


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    try:
        result = queries.by_name()[args.name](spark, args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()
    finally:
        drop_scratch_warehouses()


def _log_errors(warehouse: Warehouse, since: datetime) -> bool:
    """Log audit table errors from `since` onwards, at most one per batch and phase. Return True if there were any."""
    days = [
        str(date.fromordinal(day))
        for day in range(since.toordinal(), utc_now().toordinal() + 1)
    ]
    audit = warehouse.table(tables.AUDIT).read(days)
    errors = audit.filter(
        has_error() & (F.col("start_time") >= timestamp_literal(since))
    ).collect()
    for error in errors:
        log.error(
            "%s of batch %s failed: %s",
            error.phase,
            error.batch_id,
            error.error_message,
        )
    return bool(errors)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if any batch failed. Invalid rows alone do not count as a failure."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, function in queries.by_name().items():
            print(f"{name:30} {function.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "query":
        _run_query(spark, args)
        return 0
    warehouse = Warehouse(spark, args.warehouse, args.prefix)
    started_at = utc_now()
    args.action(warehouse, args)
    return int(_log_errors(warehouse, started_at))
