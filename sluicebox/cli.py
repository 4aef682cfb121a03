"""Command-line interface for running jobs from a scheduler or a shell.

Exits with status 0 on success, or 1 on a data error or a failed data quality check.
"""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from sluicebox.errors import DataQualityError
from sluicebox.execution import materialize
from sluicebox.operators import checks
from sluicebox.plans.orders.history import applied_batches, update_order_history
from sluicebox.plans.orders.ingest import generate_and_load, ingest_orders
from sluicebox.plans.orders.model import ORDERS
from sluicebox.plans.passengers.manifests import run_pivot_job
from sluicebox.plans.people.generate import generate_staff
from sluicebox.plans.people.job import run_people_job
from sluicebox.plans.quality.routing import route_inputs
from sluicebox.plans.quality.suite import check_orders_table
from sluicebox.plans.sales.job import run_sales_job
from sluicebox.plans.school.database import TABLES, load_school
from sluicebox.plans.students.reports import export_summary_metrics
from sluicebox.plans.students.roster import insert_signups
from sluicebox.session import build_session
from sluicebox.sources import backups, landing
from sluicebox.sources.datasets import read_dataset
from sluicebox.sources.delimited import write_csv
from sluicebox.streaming.orders import ingest_continuously

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, argparse.Namespace], None]

_ARGUMENTS = {
    "query": {"help": "subject and function, e.g. sales.top_orders"},
    "source": {"help": "input file or folder"},
    "output": {"help": "output folder"},
    "table": {"help": "catalog table"},
    "pivot_table": {"help": "catalog table for the result"},
    "history_table": {"help": "catalog table for all versions of the orders"},
    "tables": {"nargs": "+", "help": "catalog tables"},
    "database": {"help": "existing catalog database"},
    "quarantine": {"help": "folder for the rows that are set aside"},
    "rows": {"type": int, "help": "number of rows to generate"},
    "--seed": {"type": int, "default": 42},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "instant of the run; now by default",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at a bad row instead of setting it aside",
    },
    "--journal": {
        "help": "folder for the audit and profiles; in the landing folder by default"
    },
    "--every": {
        "help": "keep running and look for new files at this interval, e.g. '1 minute'"
    },
    "--findings": {"help": "folder for the rows that fail a check"},
    "--run-all": {
        "action": "store_true",
        "help": "don't skip the checks behind a failed gate",
    },
    "--run": {"help": "name of this load, which makes it safe to retry"},
    "--unique": {"help": "skip rows whose value in this column is already taken"},
}


def _run_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, enrich, load and report on sales orders."""
    run_sales_job(spark, args.source, args.output, args.table, args.strict).show(
        vertical=True
    )


def _run_staff(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, categorize and summarize the staff file."""
    run_people_job(spark, args.source, args.output, args.strict).show(vertical=True)


def _generate_staff(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate a synthetic staff file."""
    write_csv(generate_staff(spark, args.rows, args.seed), args.output)


def _generate_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land, profile and load a synthetic order batch."""
    run_at = args.at or datetime.now(UTC)
    generate_and_load(spark, args.rows, args.seed, run_at, args.output, args.table)


def _load_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each new batch in a landing directory atomically."""
    audit_df = ingest_orders(spark, args.source, args.table, args.journal)
    audit_df.groupBy("outcome").count().show()


def _stream_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream order batches as they arrive, with row-level validation."""
    ingest_continuously(spark, args.source, args.table, args.output, args.every)


def _update_order_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply new committed batches from a landing directory to the order history."""
    committed_df = landing.list_batches(spark, args.source).filter("committed")
    pending_df = committed_df.join(
        applied_batches(spark, args.history_table), "batch_file", "left_anti"
    )
    batches = landing.read_batches(
        spark, args.source, ORDERS.names, materialize(pending_df)
    )
    update_order_history(batches, args.table, args.history_table, args.quarantine)


def _back_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export tables to a single timestamped CSV backup."""
    print(
        backups.back_up(spark, args.tables, args.output, args.at or datetime.now(UTC))
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Verify the latest complete backup and restore the given tables, matched by name."""
    backups.restore(
        spark, args.source, {name.rpartition(".")[2]: name for name in args.tables}
    )


def _check_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the data quality suite on the orders table."""
    checks.raise_on_failure(
        check_orders_table(spark, args.table, args.findings, gated=not args.run_all)
    )


def _route_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Route valid customer and order files for downstream processing."""
    route_inputs(spark, args.source, args.output).show(truncate=False)


def _load_students(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append Parquet signups to the student table, assigning new ids."""
    signups_df = spark.read.parquet(args.source)
    loaded_at = args.at or datetime.now(UTC)
    options = {"run": args.run, "unique": args.unique, "strict": args.strict}
    insert_signups(signups_df, args.table, loaded_at, args.quarantine, **options)


def _report_students(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the student count and mean age."""
    export_summary_metrics(spark, args.table, args.output).show(truncate=False)


def _load_school(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the school database from a directory of Parquet tables."""
    sources = {name: read_dataset(spark, args.source, name) for name in TABLES}
    load_school(sources, args.database, args.quarantine, args.strict).show()


def _pivot_passengers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load passenger manifests, and count passengers by sex and class."""
    tables = args.table, args.pivot_table
    run_pivot_job(spark, args.source, *tables, args.quarantine, args.strict).show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a dataset and write the result as Parquet."""
    subject, _, name = args.query.partition(".")
    package = (
        "sluicebox.streaming"
        if subject == "streaming"
        else f"sluicebox.plans.{subject}"
    )
    query = getattr(importlib.import_module(f"{package}.queries"), name)
    materialize(query(spark, args.source), args.output).show()


_COMMANDS: dict[str, tuple[Job, str]] = {
    "sales": (_run_sales, "source output table --strict"),
    "staff": (_run_staff, "source output --strict"),
    "generate-staff": (_generate_staff, "rows output --seed"),
    "generate-orders": (_generate_orders, "rows output table --seed --at"),
    "load-orders": (_load_orders, "source table --journal"),
    "stream-orders": (_stream_orders, "source table output --every"),
    "order-history": (_update_order_history, "source table history_table quarantine"),
    "back-up": (_back_up, "output tables --at"),
    "restore": (_restore, "source tables"),
    "check-orders": (_check_orders, "table --findings --run-all"),
    "route": (_route_files, "source output"),
    "load-students": (
        _load_students,
        "source table quarantine --at --run --unique --strict",
    ),
    "report-students": (_report_students, "table output"),
    "load-school": (_load_school, "source database quarantine --strict"),
    "pivot": (_pivot_passengers, "source table pivot_table quarantine --strict"),
    "query": (_run_query, "query source output"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sluicebox", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sluicebox").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    try:
        args.job(build_session(master=args.master, settings=settings), args)
    except (DataQualityError, FileNotFoundError, FileExistsError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0
