"""Command-line interface with one subcommand per job, plus `query` to run any named query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.periods import DateRange
from tallyfold.functions.registry import register_functions
from tallyfold.operators.aggregates import register_sum_latest
from tallyfold.operators.sums import DEFAULT_BASELINE
from tallyfold.plans import activity_files, loads, people_and_sales
from tallyfold.plans.activity_store import ActivityStore
from tallyfold.plans.people import DEFAULT_NAME_LENGTH
from tallyfold.queries.catalog import QUERIES
from tallyfold.session import build_session
from tallyfold.sources.outputs import write_table
from tallyfold.sources.tables import ACTIVITY_REPORTS, PEOPLE, SALE_RECORDS
from tallyfold.sources.text import pin_split_size, stream_lines
from tallyfold.streaming import activity_files as file_streams
from tallyfold.streaming import feed as feed_streams
from tallyfold.streaming import people as people_streams
from tallyfold.streaming import sales as sales_streams

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "a query, as `list` shows it",
    },
    "statement": {"help": "a SQL query"},
    "--repair": {
        "required": True,
        "help": "a SQL expression that mends the column `line`",
    },
    "--data": {"required": True, "help": "folder of the Parquet tables"},
    "--input": {"required": True, "help": "folder of activity text files"},
    "--output": {"required": True, "help": "folder to write to"},
    "--save": {
        "help": "store the result in this folder instead of showing its first rows"
    },
    "--quarantine": {"help": "folder for rejected lines; a scratch folder by default"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a line with fewer than four fields",
    },
    "--replace": {
        "action": "store_true",
        "help": "set existing output aside instead of failing",
    },
    "--baseline": {
        "type": int,
        "default": DEFAULT_BASELINE,
        "help": "value of the baseline rows",
    },
    "--files": {"type": int, "default": 2, "help": "number of files to write"},
    "--threshold": {
        "type": int,
        "default": DEFAULT_NAME_LENGTH,
        "help": "name length to exceed",
    },
    "--range": {
        "required": True,
        "nargs": 2,
        "type": datetime.fromisoformat,
        "metavar": ("START", "END"),
        "help": "ISO timestamps, both exclusive",
    },
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--batch-bytes": {
        "type": int,
        "help": "take in a backlog in batches of about this size",
    },
}
_REPORT_OPTIONS = ("--input", "--baseline", "--quarantine", "--strict", "--replace")
_STREAM_OPTIONS = ("--output", "--interval", "--batch-bytes")

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tallyfold").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyfold {args.command}"
    )
    return handler(spark, args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfold")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return decorator


def _save_or_show(df: DataFrame, args: Arguments) -> None:
    if args.save:
        write_table(df, args.save, replace=args.replace)
    else:
        df.show(truncate=80)


def _batch_limit_options(args: Arguments) -> dict[str, int]:
    return {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}


@_register_command("query", "name", "--data", "--save", "--replace")
def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query."""
    _save_or_show(QUERIES[args.name](spark, args.data), args)


@_register_command("city-report", *_REPORT_OPTIONS, "--save")
def _run_city_report(spark: SparkSession, args: Arguments) -> None:
    """Build the sorted city report from text files."""
    report_df = activity_files.city_report(
        spark,
        args.input,
        args.baseline,
        quarantine=args.quarantine,
        strict=args.strict,
        replace=args.replace,
    )
    _save_or_show(report_df, args)


@_register_command("city-export", *_REPORT_OPTIONS, "--output", "--files")
def _run_city_export(spark: SparkSession, args: Arguments) -> None:
    """Compute city totals and baselines from text files and export them as text."""
    activity_files.export_city_totals(
        spark,
        args.input,
        args.output,
        args.baseline,
        files=args.files,
        quarantine=args.quarantine,
        strict=args.strict,
        replace=args.replace,
    )


@_register_command("validate-files", "--input", "--save", "--replace")
def _validate_files(spark: SparkSession, args: Arguments) -> int:
    """Validate text files and exit with code 1 if any would fail in strict mode."""
    validation_df = activity_files.validate(spark, args.input)
    _save_or_show(validation_df.orderBy("accepted", "file_name"), args)
    return 0 if validation_df.filter("NOT accepted").isEmpty() else 1


@_register_command("ingest-files", "--input", "--output", "--replace")
def _ingest_files(spark: SparkSession, args: Arguments) -> None:
    """Ingest text files as typed records and quarantine invalid lines."""
    activity_files.ingest(spark, args.input, args.output, replace=args.replace)


@_register_command("sql", "statement", "--input", "--strict", "--save", "--replace")
def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query against text files, exposed as the `activity` view."""
    register_functions(spark)
    register_sum_latest(spark, order_type="string")
    activity_files.create_view(spark, args.input, "activity", strict=args.strict)
    _save_or_show(spark.sql(args.statement), args)


@_register_command("withdraw-resent", "--input", "--output")
def _withdraw_resent(spark: SparkSession, args: Arguments) -> None:
    """Load text files if not already loaded, then retract files that only duplicate old lines."""
    store = ActivityStore(spark, args.output)
    store.load(args.input)
    store.withdraw(store.resent_files())
    store.withdrawn_files().show(truncate=False)


@_register_command("replay-quarantine", "--output", "--repair")
def _replay_quarantine(spark: SparkSession, args: Arguments) -> None:
    """Repair the quarantined lines of a store from withdraw-resent, and count those that pass."""
    store = ActivityStore(spark, args.output)
    store.replay(lambda _line: F.expr(args.repair))
    store.quarantine().show(truncate=80)


@_register_command(
    "people-and-sales", "--data", "--output", "--range", "--threshold", "--replace"
)
def _run_people_and_sales_jobs(spark: SparkSession, args: Arguments) -> None:
    """Run the three people jobs and the sales growth job, and write their results."""
    period = DateRange(*args.range)
    output_sizes_df = people_and_sales.run(
        spark, args.data, args.output, period, args.threshold, replace=args.replace
    )
    output_sizes_df.show(truncate=False)


@_register_command("load-sales", "--data", "--output", "--replace")
def _load_sales(spark: SparkSession, args: Arguments) -> None:
    """Load the sales ledger into a typed table partitioned by year."""
    loads.load_sales(spark, args.data, args.output, replace=args.replace)
    loads.load_summary(spark, args.output).orderBy("sale_year").show()


@_register_command("upsert-counts", "--data", "--output")
def _upsert_counts(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of activity reports into the current counts table."""
    ACTIVITY_REPORTS.check(spark, args.data)
    loads.upsert_counts(ACTIVITY_REPORTS.read(spark, args.data), args.output)


@_register_command("upsert-sales", "--data", "--output")
def _upsert_sales(spark: SparkSession, args: Arguments) -> None:
    """Upsert a batch of sale records into the current sales table."""
    SALE_RECORDS.check(spark, args.data)
    loads.upsert_sales(SALE_RECORDS.read(spark, args.data), args.output)


@_register_command("load-city-totals", "--input", *_STREAM_OPTIONS)
def _load_city_totals(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update stored city totals from unprocessed text files."""
    lines_df = stream_lines(spark, args.input, **_batch_limit_options(args))
    with pin_split_size(spark):
        file_streams.start_city_totals(
            lines_df, args.output, args.interval
        ).awaitTermination()


@_register_command("stream-city-report", "--input", "--baseline", *_STREAM_OPTIONS)
def _stream_city_report(spark: SparkSession, args: Arguments) -> None:
    """Update the city report as text files arrive."""
    lines_df = stream_lines(spark, args.input, **_batch_limit_options(args))
    with pin_split_size(spark):
        query = file_streams.start_city_report(
            lines_df, args.output, args.baseline, args.interval
        )
        query.awaitTermination()


@_register_command("stream-reports", "--data", *_STREAM_OPTIONS)
def _stream_reports(spark: SparkSession, args: Arguments) -> None:
    """Ingest the activity report stream, writing each report exactly once."""
    reports_df = ACTIVITY_REPORTS.stream(spark, args.data, **_batch_limit_options(args))
    feed_streams.start_report_ingest(
        reports_df, args.output, args.interval
    ).awaitTermination()


@_register_command("stream-city-totals", "--data", *_STREAM_OPTIONS)
def _stream_city_totals(spark: SparkSession, args: Arguments) -> None:
    """Update city totals from the activity report stream."""
    reports_df = ACTIVITY_REPORTS.stream(spark, args.data, **_batch_limit_options(args))
    feed_streams.start_city_totals(
        reports_df, args.output, args.interval
    ).awaitTermination()


@_register_command("stream-daily-totals", "--data", *_STREAM_OPTIONS)
def _stream_daily_totals(spark: SparkSession, args: Arguments) -> None:
    """Update daily city totals from the activity report stream."""
    reports_df = ACTIVITY_REPORTS.stream(spark, args.data, **_batch_limit_options(args))
    feed_streams.start_daily_city_totals(
        reports_df, args.output, args.interval
    ).awaitTermination()


@_register_command("stream-people", "--data", "--threshold", *_STREAM_OPTIONS)
def _stream_people(spark: SparkSession, args: Arguments) -> None:
    """Enrich new registrations as they arrive."""
    people_df = PEOPLE.stream(spark, args.data, **_batch_limit_options(args))
    query = people_streams.start_enrichment(
        people_df, args.output, args.threshold, args.interval
    )
    query.awaitTermination()


@_register_command("stream-growth", "--data", "--range", *_STREAM_OPTIONS)
def _stream_growth(spark: SparkSession, args: Arguments) -> None:
    """Update sales growth by state as sales and corrections arrive."""
    sales_df = SALE_RECORDS.stream(spark, args.data, **_batch_limit_options(args))
    period = DateRange(*args.range)
    sales_streams.start_state_growth(
        sales_df, args.output, period, args.interval
    ).awaitTermination()
