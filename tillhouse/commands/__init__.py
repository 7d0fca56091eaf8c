"""Command-line interface for running jobs from a scheduler.

Each public function in the command modules is a subcommand, and its parameters after ``spark`` are the options.
If a command returns False, as a failed check does, the process exits with status 1.
Read-only input tables can be specified as a Parquet path or ``table:<name>``.
"""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from tillhouse.commands import batch, checks, models, results, streams
from tillhouse.session import build_session
from tillhouse.streaming.runtime import StreamRun


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if "run" in inspect.signature(command).parameters:
        options["run"] = StreamRun(
            options.pop("checkpoint"), options.pop("interval"), options.pop("backlog")
        )
    return (
        1
        if command(build_session(f"tillhouse {command.__name__}"), **options) is False
        else 0
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Spark jobs for an online shop's data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for module in (batch, checks, streams, models, results):
        for name, command in vars(module).items():
            if (
                inspect.isfunction(command)
                and command.__module__ == module.__name__
                and name[0] != "_"
            ):
                description = inspect.getdoc(command)
                job = subparsers.add_parser(
                    name.replace("_", "-"),
                    help=description.split("\n")[0],
                    description=description,
                )
                _add_options(job, command)
    return parser


def _add_options(job: argparse.ArgumentParser, command: Callable) -> None:
    job.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        annotation = parameter.annotation
        if annotation is StreamRun:
            job.add_argument(
                "--checkpoint",
                required=True,
                help="the job's own read position and state",
            )
            job.add_argument(
                "--interval", help='keep running, with a batch every "10 seconds", say'
            )
            job.add_argument(
                "--backlog",
                type=int,
                help="for a backfill of web events: about how many there are",
            )
        elif annotation is bool:
            job.add_argument(flag, action="store_true")
        else:
            required = parameter.default is parameter.empty
            job.add_argument(
                flag,
                required=required,
                default=parameter.default,
                **_get_argument_kwargs(annotation),
            )


def _get_argument_kwargs(kind: type) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter of type ``kind``."""
    origin = typing.get_origin(kind)
    type_args = typing.get_args(kind)
    if origin is typing.Literal:
        return {"choices": type_args, "metavar": "NAME", "help": "one of %(choices)s"}
    value_type = type_args[0] if type_args else kind
    return {
        "type": _instant if value_type is datetime else value_type,
        "nargs": "+" if origin is list else None,
    }


def _instant(text: str) -> datetime:
    """Parse an ISO-8601 date or datetime, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
