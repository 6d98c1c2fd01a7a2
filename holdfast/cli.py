"""Command-line interface with one subcommand per job and an option for each job setting."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

import holdfast
from holdfast.errors import HoldfastError
from holdfast.execution import session_builder
from holdfast.plans import (
    behaviour,
    campaigns,
    evaluation,
    ingestion,
    inspection,
    monitoring,
    preparation,
    runs,
    serving,
    streams,
    training,
    warehouse,
)

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingestion,
    inspection,
    preparation,
    warehouse,
    behaviour,
    training,
    runs,
    evaluation,
    campaigns,
    serving,
    monitoring,
    streams,
)
_OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    type(None): str,
    date: date.fromisoformat,
}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` as jobs, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_optional_params(job: Job) -> dict[str, Any]:
    """Return the job's optional parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _add_options(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    if dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_options(parser, f"{name}_{field}", value)
    elif type(default) in _OPTION_TYPES:
        flag = "--" + name.replace("_", "-")
        converter = _OPTION_TYPES[type(default)]
        parser.add_argument(
            flag, type=converter, default=default, metavar="X", help="(%(default)s)"
        )


def _resolve_option(args: argparse.Namespace, name: str, default: Any) -> Any:
    if dataclasses.is_dataclass(default):
        fields = dataclasses.asdict(default).items()
        return type(default)(
            **{
                key: _resolve_option(args, f"{name}_{key}", value)
                for key, value in fields
            }
        )
    return getattr(args, name, default)


def _build_parser(offered: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdfast", description=holdfast.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save-as", help="write the result to this new Parquet folder"
        )
        for param_name, default in _get_optional_params(job).items():
            _add_options(subparser, param_name, default)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: dict[str, Job] | None = None
) -> int:
    """Run one job, save or preview its result, and return the exit code."""
    offered = offered or discover_jobs()
    args = _build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(holdfast.__name__).setLevel(logging.INFO)

    job = offered[args.job]
    try:
        job_kwargs = {
            name: _resolve_option(args, name, value)
            for name, value in _get_optional_params(job).items()
        }
        spark = session_builder().appName(f"holdfast {args.job}").getOrCreate()
        result_df = job(spark, args.data_dir, **job_kwargs)
    except HoldfastError as error:
        log.error("%s", error)
        return 1

    if args.save_as:
        result_df.write.parquet(args.save_as)
    else:
        result_df.show(truncate=40)
    return 0
