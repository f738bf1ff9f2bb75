"""The command line: the two batch jobs and all named queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starsift.catalog import QUERIES
from starsift.jobs.clean import run_clean_job
from starsift.jobs.delivery import clean_delivery
from starsift.jobs.report import run_report_job
from starsift.parallel import StepsFailed
from starsift.schemas import DATASET_SCHEMAS, SIGNUP_COLUMN
from starsift.session import build_session
from starsift.sources.json_lines import write_json
from starsift.sources.outputs import ModeMismatchError, OutputFolder
from starsift.sources.raw_files import RawFiles
from starsift.sources.tables import write_table
from starsift.sources.workspace import clear_work_folders

logger = logging.getLogger(__name__)

_WRITERS = {"parquet": write_table, "json": write_json}


def _add_job_arguments(parser: argparse.ArgumentParser) -> None:
    for dataset in DATASET_SCHEMAS:
        parser.add_argument(
            dataset, help=f"JSON Lines file, folder or glob of the {dataset} dataset"
        )
    parser.add_argument("output", help="folder for the outputs")
    parser.add_argument(
        "--overwrite", action="store_true", help="replace finished outputs too"
    )
    parser.add_argument(
        "--single-file", action="store_true", help="write one file per output"
    )
    parser.add_argument(
        "--signup-field", default=SIGNUP_COLUMN, help="the users' sign-up date field"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    clean_parser = subparsers.add_parser(
        "clean", help="audit and clean the five raw datasets"
    )
    _add_job_arguments(clean_parser)
    mode_group = clean_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--compatible", action="store_true", help="write the older outputs"
    )
    mode_group.add_argument(
        "--infer", action="store_true", help="take all types from the files"
    )
    _add_job_arguments(
        subparsers.add_parser("report", help="write the three check-in reports")
    )

    query_parser = subparsers.add_parser(
        "query", help="run a named query on a folder of Parquet tables"
    )
    query_parser.add_argument("name", help="one of the names from 'starsift list'")
    query_parser.add_argument("tables", help="folder that holds <table>.parquet")
    query_parser.add_argument(
        "--store", help="folder for the files that the query keeps"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result, which is otherwise shown"
    )
    query_parser.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="format of --output"
    )

    subparsers.add_parser("list", help="list the named queries")
    return parser


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = (getattr(options, dataset) for dataset in DATASET_SCHEMAS)
    inputs = RawFiles(*paths, signup_field=options.signup_field)
    output = OutputFolder(options.output, options.overwrite, options.single_file)
    if options.command == "report":
        run_report_job(spark, inputs, output)
    elif options.infer:
        clean_delivery(spark, inputs, output)
    else:
        run_clean_job(spark, inputs, output, options.compatible)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query_kwargs = {"store": options.store} if options.store else {}
    try:
        result = QUERIES[options.name](spark, options.tables, **query_kwargs)
        if options.output:
            _WRITERS[options.format](result, options.output)
        else:
            result.show(truncate=40)
    finally:
        clear_work_folders(spark)


def _requires_store(name: str) -> bool:
    return "store" in inspect.signature(QUERIES[name]).parameters


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(
                f"{name}{' [--store]' if _requires_store(name) else ''}: {query.__doc__}"
            )
        return 0
    if options.command == "query":
        if options.name not in QUERIES:
            parser.error(f"there is no query {options.name}; see 'starsift list'")
        if options.store and not _requires_store(options.name):
            parser.error(f"{options.name} keeps no files, so it takes no --store")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    handler = _run_query if options.command == "query" else _run_job
    try:
        handler(build_session(f"starsift {options.command}"), options)
    except (StepsFailed, ModeMismatchError) as error:
        logger.error("%s", error)
        return 1
    return 0
