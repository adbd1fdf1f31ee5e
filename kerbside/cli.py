"""Command-line interface: `python -m kerbside <group> <command> ...`.

Every public function in `plans`, `serving` and `operations` is exposed as a command. Parameters
without a default become positional arguments, and the rest become options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from types import ModuleType, NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from kerbside import operations, serving
from kerbside.plans import (
    expenses,
    fleet,
    logs,
    models,
    monitoring,
    profitability,
    streams,
    telemetry,
)
from kerbside.session import build_session
from kerbside.warehouse import Warehouse

Command = Callable[..., DataFrame | None]

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def _discover_commands(*modules: ModuleType) -> dict[str, Command]:
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _discover_commands(
    telemetry, fleet, expenses, profitability, monitoring, logs, streams, models
)

_COMMAND_GROUPS = {
    "query": ("run a query or a job on a folder of raw tables", QUERIES),
    "show": (
        "answer a question from the tables of a warehouse",
        _discover_commands(serving),
    ),
    "run": ("operate an installation", _discover_commands(operations)),
}


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def duration(text: str) -> timedelta:
    """Parse a duration such as 30s, 5m, 2h or 1d. The unit defaults to minutes."""
    number, unit = (
        (text[:-1], text[-1]) if text[-1:] in _DURATION_UNITS else (text, "m")
    )
    return timedelta(**{_DURATION_UNITS[unit]: float(number)})


def location(text: str) -> tuple[str, str]:
    """Parse NAME=PATH into a (name, path) tuple."""
    name, path = text.split("=", 1)
    return name, path


_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: instant,
    timedelta: duration,
    Warehouse: str,
}


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    (arg_type,) = set(get_args(annotation) or [annotation]) - {NoneType}
    kwargs = {"type": _ARGUMENT_PARSERS.get(arg_type, arg_type)}
    if get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )
    if arg_type is Warehouse:
        parser.add_argument(
            "--location",
            type=location,
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="keep one table, or the checkpoints, outside the warehouse folder",
        )


def _add_command(parser: argparse.ArgumentParser, command: Command) -> None:
    parser.set_defaults(command=command)
    signature = inspect.signature(command)
    for parameter in signature.parameters.values():
        if parameter.annotation is not SparkSession:
            _add_parameter(parser, parameter)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        parser.add_argument(
            "--rows", type=int, default=50, help="rows to print without --output"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbside", description="Fleet analytics on Spark."
    )
    group_parsers = parser.add_subparsers(required=True, metavar="GROUP")
    for group, (help_text, commands) in _COMMAND_GROUPS.items():
        subparsers = group_parsers.add_parser(group, help=help_text).add_subparsers(
            required=True, metavar="COMMAND"
        )
        for name, command in commands.items():
            docstring = inspect.getdoc(command)
            summary = docstring.partition("\n")[0]
            _add_command(
                subparsers.add_parser(name, help=summary, description=docstring),
                command,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()

    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.annotation is SparkSession:
            return spark
        if parameter.annotation is Warehouse:
            return Warehouse(spark, args.warehouse, dict(args.location))
        return getattr(args, parameter.name)

    parameters = inspect.signature(args.command).parameters.values()
    try:
        result_df = args.command(*map(resolve_argument, parameters))
    except ValueError as exc:
        parser.error(str(exc))
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
