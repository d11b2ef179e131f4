"""Command-line interface: `python -m tidebook <job> <data_dir> [options]`. Options are derived from job parameters."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from importlib import import_module
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tidebook import jobs, streaming
from tidebook.plans.staging import staging_scope
from tidebook.session import build_session
from tidebook.sources.layouts import Layout
from tidebook.sources.publications import Publication
from tidebook.streaming.runner import Pace

Job = Callable[..., DataFrame]

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

# Help text for parameters shared by multiple jobs.
_HELP = {
    "output": "where to publish; by default a new place under spark.checkpoint.dir",
    "published": "answer from the tables published in this folder, not from the raw ones",
    "archive": "the output folder of the archiving streams",
    "delta_log": "the output folder of order_deltas_from_archive",
    "index": "the output folder of stream_book_index, from which to replay only the period",
    "sources": "the folders into which messages land, each as <folder> or <venue>=<folder>, in place of the raw table",
    "table": "publish under this name in Spark's catalog, where readers never find it absent",
    "horizons": "minutes after a fill",
    **dict.fromkeys(
        ("symbols", "markets", "instruments", "assets", "referrers", "accounts"),
        "only these",
    ),
    "as_of": "the reporting time, in UTC unless it names a zone",
    "start": "the start of the period",
    "end": "the end of the period, which is not included",
    "training_periods": "how many two-week periods before the cut-off to learn from",
    "day": "a UTC day, as YYYY-MM-DD",
    "group": "the exchange group whose rows count",
    "sizes": "order sizes in quote currency",
    "progress": "where the stream keeps its checkpoints; by default <output>/_progress",
    "interval": 'keep running, with a micro-batch this often, such as "1 minute"',
    "files_per_batch": "the most files to take into one micro-batch",
}


def find_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module` with signature `(spark, data_dir, ...)`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def find_jobs() -> dict[str, Job]:
    """Return all jobs in the batch and streaming packages, keyed by name."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs_by_name |= find_module_jobs(import_module(module_info.name))
    return dict(sorted(jobs_by_name.items()))


def build_parser(offered: dict[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidebook", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="<job>", required=True)
    for name, job in (offered or find_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of raw tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            fields = (
                inspect.signature(Pace).parameters.values()
                if parameter.annotation is Pace
                else [parameter]
            )
            for field in fields:
                _add_option(subparser, field)
        subparser.add_argument(
            "--where", help="keep only the result rows that meet this SQL condition"
        )
        subparser.add_argument(
            "--save-to", help="publish the result as Parquet and show nothing"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = next(
            member for member in get_args(param_type) if member is not NoneType
        )
    is_list = get_origin(param_type) is Sequence
    element_type = get_args(param_type)[0] if is_list else param_type
    required = parameter.default is parameter.empty
    help_suffix = (
        "" if required or parameter.default is None else " (default: %(default)s)"
    )
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=_PARSERS.get(element_type, element_type),
        nargs="+" if is_list else None,
        required=required,
        default=(
            datetime.now(timezone.utc)
            if parameter.name == "as_of"
            else parameter.default
        ),
        help=_HELP.get(parameter.name, "") + help_suffix,
    )


def main(
    argv: Sequence[str] | None = None, offered: dict[str, Job] | None = None
) -> None:
    """Run one job, then show or save its result."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    condition = options.pop("where")
    save_to = options.pop("save_to")
    if "pace" in inspect.signature(job).parameters:
        options["pace"] = Pace(options.pop("interval"), options.pop("files_per_batch"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidebook").setLevel(logging.INFO)

    spark = build_session()
    with staging_scope():
        result = job(spark, **options)
        if condition:
            result = result.filter(condition)
        if save_to:
            Publication(
                spark, save_to, Layout(job.__name__, result.schema.toDDL())
            ).replace(result)
        else:
            result.show()
