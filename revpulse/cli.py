"""Command-line interface with one subcommand per job. A job's keyword-only parameters become its options.

The exit code is 0 on success, 1 if a data quality check fails under ``--strict``, and 2 if an input or
parameter is invalid.
"""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from revpulse.errors import DataQualityError, RevpulseError
from revpulse.jobs import JOBS, Job
from revpulse.policy import ActivationPolicy
from revpulse.session import get_session
from revpulse.sources.catalog import TableSpec, replace_tables
from revpulse.sources.releases import ROWS, publish, publish_to_catalog
from revpulse.sources.tables import CatalogTables, CsvTables, ParquetTables, Tables


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.view and not args.save:
        parser.error("--view needs --save")
    if (args.bind_table or args.bind_column) and args.source_format != "catalog":
        parser.error("--bind-table and --bind-column need --source-format catalog")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("revpulse").setLevel(logging.INFO)
    try:
        return _run_job(JOBS[args.job], args)
    except RevpulseError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 2


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="revpulse", description="Retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source", help="folder of input tables, or a database of the catalog"
        )
        subparser.add_argument(
            "--source-format", choices=("parquet", "csv", "catalog"), default="parquet"
        )
        for kind in ("table", "column"):
            bind_kwargs = {
                "type": _parse_key_value,
                "nargs": "+",
                "default": [],
                "metavar": "NAME=STORED",
            }
            subparser.add_argument(
                f"--bind-{kind}",
                help=f"what the catalog calls an input {kind}",
                **bind_kwargs,
            )
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="publish the result here, replacing an earlier one",
        )
        save_group = subparser.add_mutually_exclusive_group()
        save_group.add_argument(
            "--save-format", choices=("parquet", "csv", "json"), default="parquet"
        )
        save_group.add_argument(
            "--view", metavar="NAME", help="point this catalog view at the saved result"
        )
        save_group.add_argument(
            "--table",
            metavar="NAME",
            help="create or replace this catalog table with the result",
        )
        subparser.add_argument(
            "--bucket-by",
            metavar="COLUMN",
            help="bucket that table, so joins need not shuffle it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print if nothing is saved",
        )
        job_group = subparser.add_argument_group("job parameters")
        for param in _get_keyword_parameters(job):
            if param.annotation is ActivationPolicy:
                for field in dataclasses.fields(ActivationPolicy):
                    _add_option(job_group, field.name, field.type, field.default)
            else:
                _add_option(job_group, param.name, param.annotation, param.default)
    return parser


def _run_job(job: Job, args: argparse.Namespace) -> int:
    options = _get_job_options(job, args)
    spark = get_session(args.master)
    try:
        result_df, exit_code = job(spark, _open_source(spark, args), **options), 0
    except DataQualityError as error:
        result_df, exit_code = error.result, 1
    _write_result(result_df, args)
    return exit_code


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if args.source_format == "catalog":
        return CatalogTables(
            spark, args.source, dict(args.bind_table), dict(args.bind_column)
        )
    if args.source_format == "csv":
        return CsvTables(spark, args.source)
    return ParquetTables(spark, args.source, check_schemas=True)


def _get_keyword_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(group: Any, name: str, annotation: Any, default: Any) -> None:
    if isinstance(annotation, UnionType):
        annotation = get_args(annotation)[0]
    if annotation is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(annotation) is Sequence:
        kwargs = {"type": get_args(annotation)[0], "nargs": "+"}
    elif get_origin(annotation) is Mapping:
        kwargs = {"type": _parse_key_int, "nargs": "+", "metavar": "NAME=NUMBER"}
    else:
        kwargs = {"type": date.fromisoformat if annotation is date else annotation}
    group.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_key_int(text: str) -> tuple[str, int]:
    key, value = _parse_key_value(text)
    return key, int(value)


def _get_job_options(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    arg_values, options = vars(args), {}
    for param in _get_keyword_parameters(job):
        if param.annotation is ActivationPolicy:
            value = ActivationPolicy(
                *(
                    arg_values[field.name]
                    for field in dataclasses.fields(ActivationPolicy)
                )
            )
        elif get_origin(param.annotation) is Mapping:
            value = dict(arg_values[param.name])
        else:
            value = arg_values[param.name]
        options[param.name] = value
    return options


def _write_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.table:
        replace_tables([TableSpec(args.table, result_df, args.bucket_by)], args.save)
    elif args.view:
        publish_to_catalog(result_df, args.save, args.view)
    elif args.save:
        publish(result_df.sparkSession, args.save, {ROWS: result_df}, args.save_format)
    else:
        result_df.show(args.show, truncate=40)
