"""Run Pacehouse's jobs and look after a warehouse.

The exit status is 1 if a check of severity halt failed, a load was refused or the warehouse is
busy, so a scheduler can hold back the steps that follow.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path

from pacehouse.catalog import Job, discover_jobs, get_job_options
from pacehouse.files import Folder
from pacehouse.plans.consumers import keep_consumers_current
from pacehouse.plans.model_scripts import build_model
from pacehouse.plans.weekly_batch import WeeklyJob
from pacehouse.quality.script_checks import (
    load_configured_checks,
    run_check,
    run_checks,
)
from pacehouse.quality.verdicts import (
    COMPARISONS,
    HALT,
    WARN,
    CheckHalted,
    report_check_results,
)
from pacehouse.session import build_session
from pacehouse.sources.inputs import input_path
from pacehouse.sources.raw_files import read_export_files, read_page_files
from pacehouse.streaming import feed_metrics, ingest, live_tables, request_metrics
from pacehouse.warehouse import AlreadyLoaded, Warehouse, WarehouseBusy

logger = logging.getLogger(__name__)

Command = Callable[[Warehouse, argparse.Namespace], None]

# How a job's option is read, by the type of its default.
OPTION_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    int: {"type": int},
    tuple: {"nargs": "*"},
}
RAW_READERS = {"api_pages": read_page_files, "export_lines": read_export_files}
STREAMS = {
    stream.name: stream
    for stream in (
        ingest.PageIngest,
        ingest.ExportLoad,
        ingest.ExportTotals,
        ingest.MessageLog,
        live_tables.LiveProduction,
        live_tables.LiveMonthlySummary,
        feed_metrics.WeeklyCounts,
        feed_metrics.DriftAlerts,
        feed_metrics.KudosGains,
        request_metrics.RequestRate,
        request_metrics.RequestBursts,
    )
}


def run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a job, and show its first rows or write them all."""
    options = {
        option.name: getattr(args, option.name) for option in get_job_options(args.job)
    }
    result = args.job(warehouse.spark, warehouse.source, warehouse.root, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def follow(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep a stream running."""
    STREAMS[args.stream](warehouse).start(
        every=timedelta(seconds=args.every)
    ).awaitTermination()


def check(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compare the numbers of two SQL scripts."""
    scripts = (
        file.read_text(encoding="utf-8") for file in (args.script_1, args.script_2)
    )
    run_check(warehouse, *scripts, args.operator, args.severity)


def check_all(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Run the configured checks as a gate."""
    report_check_results(run_checks(warehouse, load_configured_checks(warehouse)))


def model(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build one model from a SQL script over activities and other stored models."""
    tables = {name: warehouse.model(name).read() for name in args.reads}
    script = args.script.read_text(encoding="utf-8")
    build_model(
        warehouse,
        args.name,
        script,
        {"activities": warehouse.production.read(), **tables},
    )


def land(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Add raw page or export files to the source folder's table."""
    rows = RAW_READERS[args.table](warehouse.spark, args.folder)
    path = input_path(warehouse.source, args.table)
    if "line_id" in rows.columns and Folder(warehouse.spark, path).exists():
        free = (
            warehouse.input(args.table)
            .selectExpr("coalesce(max(line_id) + 1, 0)")
            .first()[0]
        )
        rows = rows.withColumn("line_id", rows.line_id + free)
    rows.write.mode("append").parquet(path)


def show(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show the first rows of a stored table, or list the tables."""
    if args.table:
        warehouse.table(args.table).read(args.version).show(truncate=40)
    else:
        print(*warehouse.table_names(), sep="\n")


def versions(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """List the versions of production."""
    for version in warehouse.production.history():
        print(version.number, version.operation, version.batch or "")


def roll_back(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish an earlier version of production again."""
    with warehouse.lease():
        warehouse.production.roll_back(args.version)
        keep_consumers_current(warehouse)


def superseded(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the data folders that only old versions need."""
    for folder in warehouse.superseded_folders(args.keep):
        print(folder)


def discard(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Give up the weekly batches that a halt or a crash left halfway."""
    for batch in WeeklyJob(warehouse).discard_unfinished():
        print(batch.name)


def unlock(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """End the lease of an attempt that has crashed."""
    warehouse.lease().revoke()


def build_parser() -> argparse.ArgumentParser:
    """The command line. Help texts and job options come from the functions themselves."""
    parser = argparse.ArgumentParser(prog="pacehouse", description=__doc__)
    parser.add_argument("--source", required=True, help="the folder of input tables")
    parser.add_argument(
        "--warehouse", help="the warehouse's folder; by default a new one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> argparse.ArgumentParser:
        added = _add_subparser(commands, command.__name__.replace("_", "-"), command)
        added.set_defaults(command=command)
        return added

    job_names = add(run).add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        _add_job_options(_add_subparser(job_names, name, job), job)

    arguments = add(follow)
    arguments.add_argument("stream", choices=STREAMS)
    arguments.add_argument("--every", type=int, default=600, metavar="SECONDS")

    arguments = add(check)
    arguments.add_argument("script_1", type=Path)
    arguments.add_argument("script_2", type=Path)
    arguments.add_argument("operator", choices=COMPARISONS)
    arguments.add_argument("severity", choices=(WARN, HALT))

    arguments = add(model)
    arguments.add_argument("name")
    arguments.add_argument("script", type=Path)
    arguments.add_argument("--reads", nargs="*", default=(), metavar="MODEL")

    arguments = add(land)
    arguments.add_argument("table", choices=RAW_READERS)
    arguments.add_argument("folder")

    arguments = add(show)
    arguments.add_argument("table", nargs="?")
    arguments.add_argument("--version", type=int)

    add(roll_back).add_argument("version", type=int)
    add(superseded).add_argument("--keep", type=int, default=8, metavar="VERSIONS")
    for command in (check_all, versions, discard, unlock):
        add(command)
    return parser


def _add_subparser(choices, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.partition("\n")[0].replace("%", "%%")
    return choices.add_parser(name, help=summary, description=description)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("--output", help="a new folder for the result, as Parquet")
    for option in get_job_options(job):
        flag = f"--{option.name.replace('_', '-')}"
        reader = OPTION_KWARGS_BY_TYPE[type(option.default)]
        parser.add_argument(
            flag, default=option.default, help="default: %(default)s", **reader
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pacehouse").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.source, args.warehouse)
    logger.info("warehouse: %s", warehouse.root)
    try:
        args.command(warehouse, args)
    except (AlreadyLoaded, CheckHalted, WarehouseBusy) as reason:
        logger.error("stopped: %s", reason)
        return 1
    return 0
