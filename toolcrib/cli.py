"""Command-line interface that exposes each job as a subcommand and its keyword arguments as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.errors import JobError
from toolcrib.plans.assemblies import jobs as assemblies
from toolcrib.plans.audit import jobs as audit
from toolcrib.plans.catalog import jobs as catalog
from toolcrib.plans.estimates import jobs as estimates
from toolcrib.plans.learning import jobs as learning
from toolcrib.plans.loading import ingest
from toolcrib.plans.loading import jobs as loading
from toolcrib.plans.matching import jobs as matching
from toolcrib.plans.onboarding import jobs as onboarding
from toolcrib.plans.quality import jobs as quality
from toolcrib.plans.requests import jobs as requests
from toolcrib.plans.search import jobs as search
from toolcrib.plans.workbooks import jobs as workbooks
from toolcrib.session import build_session
from toolcrib.sources.formats import FORMATS
from toolcrib.sources.publication import Publication
from toolcrib.streaming import jobs as streaming

JOB_MODULES = (
    onboarding,
    workbooks,
    quality,
    loading,
    ingest,
    audit,
    catalog,
    search,
    requests,
    matching,
    assemblies,
    streaming,
    estimates,
    learning,
)

# Schedulers detect failures from the exit code, so failed checks are errors by default.
COMMAND_LINE_DEFAULTS = {"strict": True}
SHOWN_ROWS = 50


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return job entry points by name: public functions whose first two parameters are ``spark`` and ``source``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _counts(text: str) -> dict[str, int]:
    return {
        name: int(count)
        for name, count in (pair.split("=") for pair in text.split(","))
    }


def _get_argparse_kwargs(annotation: type) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        annotation = next(
            member for member in get_args(annotation) if member is not NoneType
        )
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Mapping:
        return {"type": _counts, "metavar": "NAME=N,..."}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    return {"type": annotation}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = COMMAND_LINE_DEFAULTS.get(parameter.name, parameter.default)
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=default is parameter.empty,
        default=default,
        help=None if default in (None, parameter.empty) else "default: %(default)s",
        **_get_argparse_kwargs(parameter.annotation),
    )


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="toolcrib", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "--source",
            action="append",
            required=True,
            help="where input tables are; may be repeated",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=SHOWN_ROWS,
            help="how many result rows to print as JSON",
        )
        subparser.add_argument(
            "--save", help="where to publish the whole result, under the job's name"
        )
        subparser.add_argument("--save-format", choices=FORMATS, default="parquet")
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run one job from ``modules``. Return exit code 1 if it rejects its input or a check fails."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name, max_rows, save_path, save_format = (
        options.pop(key) for key in ("job", "show", "save", "save_format")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("toolcrib").setLevel(logging.INFO)
    spark = build_session(f"toolcrib {job_name}")
    try:
        result_df = discover_jobs(modules)[job_name](spark, **options)
        if save_path:
            result_df = Publication(spark, save_path).publish(
                job_name, result_df, save_format
            )
    except JobError as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    display_df = (
        result_df.orderBy("line_id", "result_rank")
        if {"line_id", "result_rank"} <= set(result_df.columns)
        else result_df
    )
    rows = (
        display_df.limit(max_rows + 1)
        .select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
        .collect()
    )
    for (row,) in rows[:max_rows]:
        print(row)
    if len(rows) > max_rows:
        print(
            f"{job_name}: only {max_rows} rows are shown; see --show and --save",
            file=sys.stderr,
        )
    return 0
