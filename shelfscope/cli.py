"""CLI entry point: `python -m shelfscope COMMAND`, or `spark-submit shelfscope/__main__.py`."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shelfscope.errors import (
    DumpReadError,
    DumpWriteError,
    MissingTableError,
    PurgeIncompleteError,
    WarehouseWriteError,
)
from shelfscope.ingest import lenient, strict
from shelfscope.ingest.redaction import redact_dump_folder
from shelfscope.loading.erasure import purge
from shelfscope.loading.flat import rebuild_from_folder
from shelfscope.loading.load import load_dump_folder
from shelfscope.loading.refresh import REJECTIONS, refresh_warehouse
from shelfscope.plans import (
    analyses,
    dumps,
    estimates,
    graphs,
    loads,
    predictions,
    reports,
)
from shelfscope.reports.dashboard import get_sort_columns, run_dashboard
from shelfscope.session import build_session
from shelfscope.sources.dump_files import read_dump_folder, reading
from shelfscope.sources.scratch import scratch_scope
from shelfscope.sources.warehouse import Warehouse
from shelfscope.streaming import arrivals, boards, sessions
from shelfscope.streaming.loads import stream_dump_load, stream_review_append
from shelfscope.streaming.runner import Pace
from shelfscope.tables import DUMP_LINES, REMOVAL_REQUESTS

READ_FAILURE = 1
WRITE_FAILURE = 2
JOB_FAILURE = 3
PURGE_INCOMPLETE = 4

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (dumps, loads, reports, analyses, graphs, estimates, predictions)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS: dict[str, Callable[..., DataFrame]] = {
    "dump_load": stream_dump_load,
    "review_append": stream_review_append,
    "daily_avg_rating": boards.stream_daily_avg_rating,
    "top_sellers": boards.stream_top_sellers,
    "top_reviewers": boards.stream_top_reviewers,
    "category_usefulness": boards.stream_category_usefulness,
    "review_lateness": arrivals.stream_review_lateness,
    "reviews_awaiting_product": arrivals.stream_reviews_awaiting_product,
    "reviewer_sessions": sessions.stream_reviewer_sessions,
}
STREAM_FOLDER_ARGS = ("dump_dir", "review_dir", "crawl_dir")

# Output tables of the `convert` command: table name -> (converter, sort columns).
CONVERSIONS = {
    DUMP_LINES.name: (
        lambda spark, folder: read_dump_folder(spark, folder).lines,
        DUMP_LINES.key,
    ),
    "dump_record": (lenient.record_texts, ("file_id", "record_no")),
    "nested_product": (strict.nested_products, ("asin",)),
}


def _show_all(title: str, df: DataFrame) -> None:
    print(title)
    df.show(df.count(), truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_all(
        "load",
        load_dump_folder(spark, args.dump_dir, args.warehouse).offered_and_added(),
    )
    if args.dashboard:
        _dashboard(spark, args)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    for name, report in run_dashboard(
        Warehouse(spark, args.warehouse), args.asin, args.output
    ):
        _show_all(name, report.orderBy(get_sort_columns(report)))


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_all("rebuild", rebuild_from_folder(spark, args.dump_dir, args.folder))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    refresh_warehouse(warehouse, args.dump_dir, Warehouse(spark, args.feeds)).show(
        truncate=60
    )
    _show_all("refused", warehouse.read(REJECTIONS))


def _redact(spark: SparkSession, args: argparse.Namespace) -> None:
    requests = Warehouse(spark, args.feeds).read(REMOVAL_REQUESTS)
    redact_dump_folder(spark, args.dump_dir, requests, args.output_dir)


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    requests = Warehouse(spark, args.feeds).read(REMOVAL_REQUESTS)
    purge(Warehouse(spark, args.warehouse), requests).orderBy("request_id").show()


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    convert, sort_cols = CONVERSIONS[args.to]
    with reading(args.dump_dir):
        table = Warehouse(spark, args.folder).publish(
            args.to, convert(spark, args.dump_dir), sort_cols
        )
    table.show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMS[args.name]
    required_args = [
        name for name in STREAM_FOLDER_ARGS if name in inspect.signature(job).parameters
    ]
    folders = {name: getattr(args, name) for name in required_args}
    if None in folders.values():
        sys.exit(
            f"{args.name} needs --" + " and --".join(required_args).replace("_", "-")
        )
    trigger_config = Pace(args.files_per_batch, args.every)
    job(Warehouse(spark, args.warehouse), **folders, pace=trigger_config).show()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    writes_output = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark, args.folder, **({"output_dir": args.output} if writes_output else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfscope")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable | None, summary: str, *positional_args: str
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    load = add_command(
        "load", _load, "load text dumps into a warehouse", "dump_dir", "warehouse"
    )
    load.add_argument("--dashboard", action="store_true", help="then run the dashboard")
    dashboard = add_command(
        "dashboard", _dashboard, "print the standard reports", "warehouse"
    )
    for report_parser in (load, dashboard):
        report_parser.add_argument(
            "--asin", help="begin with the reports on this product"
        )
        report_parser.add_argument(
            "--output", help="keep the reports as tables in this folder"
        )

    add_command(
        "rebuild",
        _rebuild,
        "rebuild the flat layout from text dumps",
        "dump_dir",
        "folder",
    )
    add_command(
        "refresh", _refresh, "apply all waiting input", "dump_dir", "feeds", "warehouse"
    )
    add_command(
        "redact",
        _redact,
        "erase removed rows from dumps",
        "dump_dir",
        "feeds",
        "output_dir",
    )
    add_command(
        "purge", _purge, "erase products and customers for good", "feeds", "warehouse"
    )
    convert = add_command(
        "convert", _convert, "turn text dumps into one table", "dump_dir", "folder"
    )
    convert.add_argument("--to", choices=CONVERSIONS, default=DUMP_LINES.name)

    stream = add_command("stream", _stream, "keep tables current from arriving files")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("warehouse")
    for folder_arg in STREAM_FOLDER_ARGS:
        stream.add_argument(
            f"--{folder_arg.replace('_', '-')}", help="a folder to watch"
        )
    stream.add_argument(
        "--every", help='keep watching, e.g. "1 minute"; by default stop when done'
    )
    stream.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)

    run = add_command("run", _run, "run one job on a folder of tables")
    run.add_argument(
        "name", choices=JOBS, metavar="name", help="see the `jobs` command"
    )
    run.add_argument("folder")
    run.add_argument(
        "--output", help="where a job that writes keeps its tables; else a dry run"
    )
    run.add_argument(
        "--save", help="write the result to this new Parquet folder, not the screen"
    )
    add_command("jobs", None, "list the jobs that `run` knows")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or one of the four failure codes."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfscope").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            args.action(spark, args)
    except DumpReadError as error:
        return _report_failure(READ_FAILURE, error)
    except (WarehouseWriteError, DumpWriteError) as error:
        return _report_failure(WRITE_FAILURE, error)
    except PurgeIncompleteError as error:
        print(*error.paths, sep="\n")
        return _report_failure(PURGE_INCOMPLETE, error)
    except (MissingTableError, PySparkException, Py4JJavaError) as error:
        return _report_failure(JOB_FAILURE, error)
    return 0


def _report_failure(exit_code: int, error: Exception) -> int:
    print(f"error: {error}", file=sys.stderr)
    return exit_code
