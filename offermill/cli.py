"""Command-line interface: ``offermill <job> --data <folder> --out <folder>``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from offermill import models, plans, streaming
from offermill.config import AdApi, ListingSite
from offermill.functions.html import profile_from_dict
from offermill.registry import JOBS
from offermill.session import build_session
from offermill.sources.inputs import FORMATS, Inputs, Pace, Source
from offermill.sources.schemas import INPUT_SCHEMAS
from offermill.sources.workspace import Workspace

# Job parameters loaded from config file sections, mapped to their factory functions.
CONFIG_SECTIONS = {
    "site": ListingSite.from_dict,
    "api": lambda settings: AdApi(**settings),
    "profile": profile_from_dict,
}


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword-only parameters as options."""
    parser = argparse.ArgumentParser(
        prog="offermill", description="Run one job over captured property offers."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_fn in all_jobs().items():
        doc = inspect.getdoc(job_fn)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        _add_common_options(command)
        if job_fn.__module__.startswith(streaming.__name__):
            command.add_argument(
                "--files-per-batch",
                type=int,
                metavar="N",
                help="most files per micro-batch",
            )
            command.add_argument(
                "--poll-seconds",
                type=int,
                metavar="N",
                help="keep running, and poll this often",
            )
        command.set_defaults(files_per_batch=None, poll_seconds=None)
        for parameter in _get_keyword_parameters(job_fn):
            if parameter.name not in CONFIG_SECTIONS:
                _add_option(command, parameter)
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it has no ``out`` parameter, save its result as a snapshot named after the job."""
    job_fn = JOBS[arguments.job]
    config = (
        tomllib.loads(arguments.config.read_text(encoding="utf-8"))
        if arguments.config
        else {}
    )
    options = {}
    for name in (parameter.name for parameter in _get_keyword_parameters(job_fn)):
        if name not in CONFIG_SECTIONS:
            options[name] = getattr(arguments, name)
        elif name in config:
            options[name] = CONFIG_SECTIONS[name](config[name])
    locations = {table: [] for table in arguments.empty}
    for table, source in arguments.input:
        locations.setdefault(table, []).append(source)
    inputs = Inputs(
        spark,
        arguments.data,
        pace=Pace(arguments.files_per_batch, arguments.poll_seconds),
        **locations,
    )
    if "out" in inspect.signature(job_fn).parameters:
        return job_fn(spark, inputs, arguments.out, **options)
    return (
        Workspace(spark, arguments.out)
        .snapshot(arguments.job)
        .replace(job_fn(spark, inputs, **options))
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Start a Spark session, run one job and show the first rows of its result."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("offermill").setLevel(logging.INFO)
    with build_session(settings=dict(arguments.set)) as spark:
        result = run(spark, arguments)
        if arguments.show:
            result.show(arguments.show)


def _add_common_options(command: argparse.ArgumentParser) -> None:
    repeatable = {"action": "append", "default": []}
    command.add_argument(
        "--data",
        metavar="FOLDER",
        help="folder that holds the inputs as <table>.parquet",
    )
    command.add_argument(
        "--input",
        type=_input_option,
        metavar="TABLE=[FORMAT:]PATH",
        help=f"read a table from here, or from several places if repeated; formats: {', '.join(FORMATS)}",
        **repeatable,
    )
    command.add_argument(
        "--empty",
        type=_table_name,
        metavar="TABLE",
        help="take a table as empty",
        **repeatable,
    )
    command.add_argument(
        "--out",
        required=True,
        metavar="FOLDER",
        help="folder for tables, queues and progress",
    )
    command.add_argument(
        "--config",
        type=Path,
        metavar="FILE",
        help="TOML file with [site], [api] or [profile]",
    )
    command.add_argument(
        "--set",
        type=_assignment,
        metavar="KEY=VALUE",
        help="a Spark setting",
        **repeatable,
    )
    command.add_argument(
        "--show", type=int, default=10, metavar="N", help="result rows to print"
    )


def _get_keyword_parameters(job_fn: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job_fn).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    common_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.annotation is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif parameter.annotation == date | None:
        command.add_argument(flag, type=date.fromisoformat, metavar="YYYY-MM-DD")
    else:
        value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        nargs = "+" if get_origin(parameter.annotation) is Sequence else None
        command.add_argument(
            flag, type=value_type, nargs=nargs, metavar="N", **common_kwargs
        )


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} lacks an '='")
    return name, value


def _table_name(text: str) -> str:
    if text not in INPUT_SCHEMAS:
        raise argparse.ArgumentTypeError(
            f"{text!r} is none of {', '.join(INPUT_SCHEMAS)}"
        )
    return text


def _input_option(text: str) -> tuple[str, Source]:
    table, location = _assignment(text)
    file_format, _, path = location.partition(":")
    return _table_name(table), (
        Source(path, file_format) if file_format in FORMATS else Source(location)
    )
