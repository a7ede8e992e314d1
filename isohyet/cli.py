"""Command-line interface that exposes each job as a subcommand and its keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from isohyet import plans, streaming
from isohyet.session import build_session

Job = Callable[..., DataFrame]

_COMMON_JOB_PARAMETERS = ["spark", "data_dir"]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == _COMMON_JOB_PARAMETERS
    }


def discover_all_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in the ``plans`` and ``streaming`` packages."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= discover_jobs(import_module(module_info.name))
    return jobs


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the selected job, then save or preview its result. ``jobs`` defaults to :func:`discover_all_jobs`."""
    jobs = jobs or discover_all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, master, output_path, num_rows = (
        options.pop(name) for name in ("job", "master", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")

    result_df = jobs[job_name](build_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="isohyet", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder that holds the input")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=50,
            help="how many rows to print otherwise",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in _COMMON_JOB_PARAMETERS:
            arg_type, *_ = get_args(type_hints[name]) or [type_hints[name]]
            arg_kwargs = (
                {"action": "store_true"} if arg_type is bool else {"type": arg_type}
            )
            subparser.add_argument(
                "--" + name.replace("_", "-"), default=parameter.default, **arg_kwargs
            )
