"""The command line: ``python -m pagekin JOB --data-dir DIR [--output-dir DIR] [settings]``.

Every function in ``plans`` and ``streaming`` that starts with ``spark, data_dir`` is a command, and
its keyword arguments are the command's options. A command with a missing or invalid setting stops
before Spark is started.
"""

import argparse
import dataclasses
import inspect
import os
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from importlib import import_module
from pathlib import Path
from types import ModuleType

import pandas as pd

from pagekin import plans, streaming
from pagekin.session import create_session
from pagekin.sources.tables import SnapshotTable
from pagekin.sources.transport import Token

# Read the token from the environment, since a CLI option would expose it in process listings.
TOKEN_VARIABLE = "PAGEKIN_TOKEN"
# Path to a file holding a short-lived token, which the issuer is responsible for refreshing.
TOKEN_FILE_VARIABLE = "PAGEKIN_TOKEN_FILE"

_JOB_PACKAGES = (plans, streaming)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``15min`` or ``50ms``."""
    if not text[-1:].isalpha():
        raise ValueError(f"{text!r} has no unit")
    return pd.Timedelta(text).to_pytimedelta()


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def folder(text: str) -> str:
    """Validate that a path is not blank and return it."""
    if not text.strip():
        raise ValueError("blank path")
    return text


_READERS = {int: int, float: float, str: str, timedelta: duration, datetime: instant}


def get_all_jobs() -> dict[str, Callable]:
    """Return all jobs, keyed by name."""
    modules = [
        import_module(f"{package.__name__}.{module_info.name}")
        for package in _JOB_PACKAGES
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return discover_jobs(modules)


def discover_jobs(modules: Sequence[ModuleType]) -> dict[str, Callable]:
    """Return the modules' public functions that take ``spark, data_dir`` first, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_token() -> Token:
    if path := os.environ.get(TOKEN_FILE_VARIABLE):
        return lambda: Path(path).read_text().strip()
    return os.environ.get(TOKEN_VARIABLE)


def _get_keyword_only_params(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    """Add a CLI option for a job parameter, or one option per field if it is a dataclass."""
    flag = f"--{name.replace('_', '-')}"
    base_type = next(iter(typing.get_args(kind)), kind)
    if dataclasses.is_dataclass(kind):
        group = parser.add_argument_group(name, inspect.getdoc(kind))
        for field in dataclasses.fields(kind):
            _add_option(group, field.name, field.type, getattr(default, field.name))
    elif kind is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif name == "token":
        parser.set_defaults(token=_get_token())
    elif base_type in _READERS:
        nargs = "+" if typing.get_origin(kind) is tuple else None
        help_text = None if default is None else f"by default {default}"
        converter = _READERS[base_type]
        parser.add_argument(
            flag, type=converter, nargs=nargs, default=default, help=help_text
        )
    else:
        parser.set_defaults(**{name: default})


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="pagekin", description="Find related documents."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (offered or get_all_jobs()).items():
        command = subparsers.add_parser(
            name,
            help=inspect.getdoc(job).splitlines()[0].replace("%", "%%"),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data-dir", type=folder, required=True, help="the input tables"
        )
        if "output_dir" in inspect.signature(job).parameters:
            command.add_argument(
                "--output-dir", type=folder, required=True, help="where it writes"
            )
        command.add_argument(
            "--result", type=folder, help="store the returned rows as this table"
        )
        for param in _get_keyword_only_params(job):
            _add_option(command, param.name, param.annotation, param.default)
    return parser


def get_job_kwargs(options: argparse.Namespace) -> dict[str, object]:
    """Build the keyword arguments for the selected job from the parsed options."""
    parsed_args = vars(options)
    kwargs = {
        name: parsed_args[name]
        for name in ("data_dir", "output_dir")
        if name in parsed_args
    }
    for param in _get_keyword_only_params(options.job):
        if dataclasses.is_dataclass(param_type := param.annotation):
            fields = {
                field.name: parsed_args[field.name]
                for field in dataclasses.fields(param_type)
            }
            kwargs[param.name] = param_type(**fields)
        else:
            kwargs[param.name] = parsed_args[param.name]
    return kwargs


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run a job, then write its result to a table or show the first rows."""
    parser = build_parser(offered)
    options = parser.parse_args(argv)
    try:
        job_kwargs = get_job_kwargs(options)
    except ValueError as exc:
        parser.error(str(exc))
    spark = create_session(f"pagekin {options.job.__name__}")
    result_df = options.job(spark, **job_kwargs)
    if options.result:
        SnapshotTable(spark, options.result).replace(result_df)
    else:
        result_df.show(truncate=60)
