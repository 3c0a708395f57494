"""Build and query a retail sales warehouse."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from tillhouse.plans.medallion import (
    JOB_NAMES,
    JobFailedError,
    Run,
    Warehouse,
    run_jobs,
)
from tillhouse.queries.catalog import QUERIES
from tillhouse.session import build_session
from tillhouse.sources import views

log = logging.getLogger("tillhouse")

_RUN_FLAGS = {
    "incremental": "pass on only the merged transactions instead of rebuilding silver and the star",
    "strict": "fail if a file has a bad header instead of leaving it out",
    "iso_dates": "also accept sale dates written yyyy-MM-dd",
    "infer_types": "read each column of each file by the type that all its values have",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except JobFailedError as error:
        log.error("%s", error)
        return 1
    return 0


def _run(options: argparse.Namespace) -> None:
    warehouse = Warehouse.at(build_session(), options.base)
    flags = {name: getattr(options, name) for name in _RUN_FLAGS}
    jobs = Run(
        warehouse, options.initial, options.increment, options.run_time, **flags
    ).jobs()
    run_jobs(
        {name: job for name, job in jobs.items() if name in options.jobs},
        options.retries,
    )


def _compact(options: argparse.Namespace) -> None:
    Warehouse.at(build_session(), options.base).compact()


def _show(options: argparse.Namespace) -> None:
    for name, df in Warehouse.at(build_session(), options.base).read().items():
        print(name)
        df.printSchema()
        df.show(options.rows)


def _sql(options: argparse.Namespace) -> None:
    spark = build_session()
    tables = Warehouse.at(spark, options.base).read()
    views.sql(spark, options.statement, **tables).show(options.rows, truncate=False)


def _query(options: argparse.Namespace) -> None:
    result = QUERIES[options.name](build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows)


def _list(options: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser("run", help="go from CSV exports to the seven tables")
    run.set_defaults(command=_run)
    run.add_argument(
        "--initial", required=True, help="file or folder of the first export"
    )
    run.add_argument(
        "--increment", help="file or folder of changes; default: the first export"
    )
    run.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time that stamps the run; give it again to resume; default: now",
    )
    for name, help_text in _RUN_FLAGS.items():
        run.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )
    run.add_argument(
        "--jobs", nargs="+", choices=JOB_NAMES, default=JOB_NAMES, help="default: all"
    )
    run.add_argument(
        "--retries", type=int, default=1, help="further attempts per job; default: 1"
    )

    compact = commands.add_parser(
        "compact", help="store the large tables in order of id"
    )
    compact.set_defaults(command=_compact)

    show = commands.add_parser(
        "show", help="print the schema and a few rows of each table"
    )
    show.set_defaults(command=_show)

    sql = commands.add_parser(
        "sql", help="run Spark SQL over the tables, by their names"
    )
    sql.set_defaults(command=_sql)
    sql.add_argument("statement")

    query = commands.add_parser("query", help="run a named query on a dataset folder")
    query.set_defaults(command=_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--data", required=True, help="folder with the txn_*.parquet tables"
    )
    query.add_argument("--output", help="new folder for the whole result, as Parquet")

    commands.add_parser("list", help="describe the named queries").set_defaults(
        command=_list
    )

    for command in (run, compact, show, sql):
        command.add_argument(
            "--base", required=True, help="folder that holds the tables"
        )
    for command, rows in ((show, 3), (sql, 20), (query, 20)):
        command.add_argument(
            "--rows", type=int, default=rows, help=f"to print; default: {rows}"
        )
    return parser
