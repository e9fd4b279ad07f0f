"""The command line: ``feedmirror JOB --data-dir DIR [--output-dir DIR] [options of the job]``.

Every job in ``feedmirror.plans`` is a subcommand, and its plain parameters are that subcommand's options.
"""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from types import UnionType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from feedmirror import plans
from feedmirror.session import build_session
from feedmirror.sources.http import CredentialFile, Fetcher, HttpTransport

Job = Callable[..., DataFrame]

_OPTION_TYPES = {str: str, int: int, date: date.fromisoformat}
_HELP = {
    "data_dir": "the folder of input tables, which is only read",
    "output_dir": "the folder in which jobs store their tables and continue from each other",
}


def discover_jobs() -> dict[str, Job]:
    """Return the public ``feedmirror.plans`` functions that take ``(spark, data_dir, ...)``, keyed by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        param_type, *_ = (
            get_args(hints[name])
            if isinstance(hints[name], UnionType)
            else [hints[name]]
        )
        if param_type in _OPTION_TYPES:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                type=_OPTION_TYPES[param_type],
                required=required,
                default=parameter.default,
                help=_HELP.get(
                    name,
                    (
                        None
                        if required or parameter.default is None
                        else "default: %(default)s"
                    ),
                ),
            )
        elif param_type is bool:
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                action=argparse.BooleanOptionalAction,
                default=parameter.default,
            )
        elif param_type is Fetcher:
            subparser.add_argument(
                "--credentials",
                dest=name,
                metavar="FILE",
                type=lambda path: Fetcher(HttpTransport(CredentialFile(path))),
                help="call the live services with the logins in this JSON file, which every executor can read",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="feedmirror", description="Replicate paged API feeds into typed tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--result-dir",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    result_df = job(build_session(f"feedmirror {job.__name__}"), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)
