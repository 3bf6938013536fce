"""Command-line interface with one subcommand per job.

The exit code is 0 if the job succeeded, 1 if it failed, 2 if it could not start, and 3 if it
finished but rejected a file or a month.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardledger import schema
from wardledger.functions.text import exact, folded
from wardledger.operators.calendar import EXPIRY_GAP_MONTHS
from wardledger.operators.gates import Batch
from wardledger.operators.scd2 import MergeRules
from wardledger.plans import (
    dimensions,
    facts,
    publishing,
    refusals,
    scanning,
    staging,
    upkeep,
)
from wardledger.plans.warehouse import OtherRulesError, Warehouse
from wardledger.queries.index import all_queries
from wardledger.session import build_session
from wardledger.sources.database import Database
from wardledger.sources.store import Store
from wardledger.streaming import loading, monitoring, revisions
from wardledger.streaming.runner import read_parquet_stream

log = logging.getLogger(__name__)

DONE, UNUSABLE, REFUSED = 0, 2, 3

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], int | None]

# Streaming jobs that maintain their own tables, each paired with the schema of its Parquet input.
_MONITORS = {
    "keys": (monitoring.track_keys, schema.FILE_ROWS),
    "absences": (monitoring.alert_on_absence, schema.FILE_ROWS),
    "totals": (monitoring.total_by_parent, schema.FILE_ROWS),
    "audit": (monitoring.audit_arrivals, schema.FILE_ROWS),
    "latest-revisions": (revisions.keep_latest_revisions, schema.REVISIONS),
    "daily-revisions": (revisions.count_revisions_by_day, schema.REVISIONS),
}

_ARGUMENT_SPECS = {
    "warehouse": {"help": "the warehouse's folder"},
    "store": {"help": "the folder of a warehouse, a report or another set of tables"},
    "folder": {"help": "a folder of monthly CSV files"},
    "landing": {"help": "the folder in which new Parquet deliveries land"},
    "rows": {
        "help": "a Parquet table of the rows of monthly files, as 'scan' writes it"
    },
    "revisions": {"help": "a Parquet table of late corrections"},
    "dimension": {"help": "a Parquet table in the layout of the provider dimension"},
    "file": {
        "nargs": "?",
        "help": "the file to stage; by default the last that passes",
    },
    "table": {"help": "the name of a stored table"},
    "version": {"type": int, "help": "the number of a publish"},
    "monitor": {"choices": _MONITORS, "help": "the tables to keep"},
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "a folder of input tables, each named <table>.parquet"},
    "--facts": {"action": "store_true", "help": "load the fact table too"},
    "--multiline": {
        "action": "store_true",
        "help": "let quoted fields hold line breaks",
    },
    "--jdbc": {
        "action": "store_true",
        "help": "take the table from the database that WARDLEDGER_JDBC_URL names",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, as in '5 minutes'; by default stop once caught up",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write the result to this new folder instead of showing its top",
    },
    "--csv": {"action": "store_true", "help": "write CSV files instead of Parquet"},
}

_commands: list[tuple[Handler, Sequence[str]]] = []


def _register_command(*arguments: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name, with the given arguments from ``_ARGUMENT_SPECS``."""

    def register(handler: Handler) -> Handler:
        _commands.append((handler, arguments))
        return handler

    return register


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    rules = MergeRules(exact if args.exact else folded, args.expiry_gap)
    return Warehouse(spark, args.warehouse, args.database, rules)


def _rows(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schema.FILE_ROWS).parquet(args.rows)


def _get_exit_code(batches: Iterable[Batch]) -> int:
    return DONE if all(batch.ok for batch in batches) else REFUSED


def _output_result(result_df: DataFrame, args: Arguments) -> None:
    if not args.output:
        result_df.show(50, truncate=False)
    elif args.csv:
        string_df = result_df.select(
            *(result_df[name].cast("string") for name in result_df.columns)
        )
        string_df.write.csv(
            args.output,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    else:
        result_df.write.parquet(args.output)


@_register_command("warehouse")
def set_up(spark: SparkSession, args: Arguments) -> None:
    """Create the warehouse if it does not exist and truncate its staging table, preserving history."""
    _open_warehouse(spark, args).set_up()


@_register_command("warehouse", "folder", "file", "--multiline")
def stage(spark: SparkSession, args: Arguments) -> int:
    """Validate a monthly file and overwrite the staging table with it."""
    file_names = [args.file] if args.file else None
    result = staging.stage_folder(
        _open_warehouse(spark, args), args.folder, file_names, args.multiline
    )
    return REFUSED if result.refused else DONE


@_register_command("warehouse", "--facts")
def merge(spark: SparkSession, args: Arguments) -> int:
    """Merge the staged month into the month and provider dimensions."""
    warehouse = _open_warehouse(spark, args)
    return _get_exit_code(
        facts.load_staged_facts(warehouse).batches
        if args.facts
        else [dimensions.merge_staged(warehouse)]
    )


@_register_command("warehouse", "folder", "--multiline")
def load(spark: SparkSession, args: Arguments) -> int:
    """Stage and merge each file in a folder that is new or corrects the latest month."""
    return _get_exit_code(
        dimensions.load_folder(
            _open_warehouse(spark, args), args.folder, args.multiline
        )
    )


@_register_command("warehouse", "rows")
def catch_up(spark: SparkSession, args: Arguments) -> int:
    """Merge the staged month and a backlog of monthly files in one step."""
    return _get_exit_code(
        dimensions.catch_up(_open_warehouse(spark, args), _rows(spark, args))
    )


@_register_command("warehouse", "rows", "--facts")
def rebuild(spark: SparkSession, args: Arguments) -> int:
    """Rebuild the dimensions from all monthly files, including late arrivals. Without --facts, facts are truncated."""
    warehouse = _open_warehouse(spark, args)
    rows_df = _rows(spark, args)
    return _get_exit_code(
        facts.backfill_facts(warehouse, rows_df).batches
        if args.facts
        else dimensions.rebuild(warehouse, rows_df)
    )


@_register_command("warehouse", "rows")
def backfill(spark: SparkSession, args: Arguments) -> int:
    """Backfill late-arriving months into the dimensions and facts, preserving published keys."""
    return _get_exit_code(
        facts.backfill_late_months(
            _open_warehouse(spark, args), _rows(spark, args)
        ).batches
    )


@_register_command("warehouse")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Drop empty provider versions, merge redundant consecutive versions, and reassign their facts."""
    upkeep.compact_providers(_open_warehouse(spark, args))


@_register_command("warehouse", "dimension", "--jdbc")
def import_providers(spark: SparkSession, args: Arguments) -> None:
    """Initialize a warehouse from an existing provider dimension, quarantining rows that violate a constraint."""
    if args.jdbc:
        source_df = Database.from_environment().read_by_key(
            spark, args.dimension, "provider_key"
        )
    else:
        source_df = spark.read.parquet(args.dimension)
    upkeep.import_providers(_open_warehouse(spark, args), source_df)


@_register_command("warehouse")
def repair(spark: SparkSession, args: Arguments) -> None:
    """Repair inverted or overlapping validity intervals and incorrect current flags."""
    upkeep.repair_providers(_open_warehouse(spark, args))


@_register_command("warehouse")
def roll_back(spark: SparkSession, args: Arguments) -> int:
    """Roll back the latest month."""
    return DONE if upkeep.roll_back(_open_warehouse(spark, args)) else REFUSED


@_register_command("warehouse", "version")
def restore(spark: SparkSession, args: Arguments) -> None:
    """Restore the warehouse to an earlier published version."""
    upkeep.restore(_open_warehouse(spark, args), args.version)


@_register_command("warehouse", "--output", "--csv")
def load_log(spark: SparkSession, args: Arguments) -> None:
    """List every file and load attempted so far, with its status and the changes it made."""
    _output_result(_open_warehouse(spark, args).load_log(), args)


@_register_command("warehouse", "--output", "--csv")
def deliveries(spark: SparkSession, args: Arguments) -> None:
    """List the outcome of each new or replaced file detected by a folder load."""
    _output_result(_open_warehouse(spark, args).deliveries(), args)


@_register_command("warehouse", "--output", "--csv")
def evidence(spark: SparkSession, args: Arguments) -> None:
    """List the validation errors that the sender of each rejected file must fix."""
    _output_result(refusals.read_rejection_evidence(_open_warehouse(spark, args)), args)


@_register_command("store", "table")
def export(spark: SparkSession, args: Arguments) -> None:
    """Export a table to the database at WARDLEDGER_JDBC_URL, overwriting the table of the same name."""
    row_count = Database.from_environment().replace_table(
        args.table, Store(spark, args.store).read(args.table)
    )
    log.info("%s now holds %d rows", args.table, row_count)


@_register_command("store", "folder", "--multiline")
def audit(spark: SparkSession, args: Arguments) -> None:
    """Audit the provider codes in a folder's files and write the change report."""
    publishing.audit_folder(Store(spark, args.store), args.folder, args.multiline).show(
        truncate=False
    )


@_register_command("folder", "--multiline", "--output", "--csv")
def scan(spark: SparkSession, args: Arguments) -> None:
    """Read a folder's files, without validation, into the raw rows table used by backfills and reports."""
    _output_result(scanning.read_file_rows(spark, args.folder, args.multiline), args)


@_register_command("store", "rows")
def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Store valid rows and quarantine those that fail a validation rule."""
    publishing.quarantine_rows(Store(spark, args.store), _rows(spark, args))


@_register_command("store", "rows")
def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the dashboard's table of activity and four-hour performance."""
    publishing.refresh_dashboard(Store(spark, args.store), _rows(spark, args))


@_register_command("store", "rows")
def store_figures(spark: SparkSession, args: Arguments) -> None:
    """Store the monthly returns as typed figures so that late corrections can be applied."""
    facts.store_figures(Store(spark, args.store), _rows(spark, args))


@_register_command("store", "revisions")
def revise(spark: SparkSession, args: Arguments) -> None:
    """Upsert late corrections into the stored figures."""
    facts.merge_revisions(
        Store(spark, args.store),
        spark.read.schema(schema.REVISIONS).parquet(args.revisions),
    )


@_register_command("warehouse", "folder", "--every")
def watch_stage(spark: SparkSession, args: Arguments) -> None:
    """Validate CSV files as they arrive and stage every valid month."""
    loading.build_staging_job(spark, args.folder).start(
        _open_warehouse(spark, args), args.every
    ).awaitTermination()


@_register_command("warehouse", "landing", "--every")
def watch_merge(spark: SparkSession, args: Arguments) -> None:
    """Merge monthly files into the dimensions as they arrive."""
    warehouse = _open_warehouse(spark, args)
    stream_df = read_parquet_stream(spark, args.landing, schema.FILE_ROWS)
    loading.build_dimension_merge_job(stream_df, warehouse).start(
        warehouse, args.every
    ).awaitTermination()


@_register_command("monitor", "store", "landing", "--every")
def watch(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming monitor over the monthly files or corrections that arrive in a landing folder."""
    build_job, input_schema = _MONITORS[args.monitor]
    build_job(read_parquet_stream(spark, args.landing, input_schema)).start(
        Store(spark, args.store), args.every
    ).awaitTermination()


@_register_command("store", "table", "--output", "--csv")
def show(spark: SparkSession, args: Arguments) -> None:
    """Show a stored table, or write it to files."""
    _output_result(Store(spark, args.store).read(args.table), args)


@_register_command("query", "data_dir", "--output", "--csv")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the predefined queries."""
    _output_result(all_queries()[args.query](spark, args.data_dir), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the global options and all subcommands."""
    parser = argparse.ArgumentParser(prog="wardledger", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit's, or this machine"
    )
    parser.add_argument(
        "--spark-log",
        choices=["ERROR", "WARN", "INFO"],
        default="ERROR",
        help="Spark's log level",
    )
    parser.add_argument(
        "--database", help="also show the warehouse's tables in this catalog database"
    )
    parser.add_argument(
        "--exact",
        action="store_true",
        help="let case and trailing spaces make a difference",
    )
    parser.add_argument(
        "--expiry-gap",
        type=int,
        default=EXPIRY_GAP_MONTHS,
        metavar="MONTHS",
        help="the absence that closes a version",
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for handler, arguments in _commands:
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(handler=handler)
        for name in arguments:
            subparser.add_argument(name, **_ARGUMENT_SPECS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardledger").setLevel(logging.INFO)
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.spark_log)
    try:
        return args.handler(spark, args) or DONE
    except (
        AnalysisException,
        FileNotFoundError,
        LookupError,
        OtherRulesError,
    ) as error:
        log.error("%s", error)
        return UNUSABLE
