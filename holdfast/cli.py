"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import sys
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time
from pathlib import Path

from holdfast.errors import HoldfastError
from holdfast.jobs import COMMANDS
from holdfast.session import build_session


def _parse_json_object(text: str) -> dict:
    """Parse a JSON object given inline or as an `@path` file reference."""
    return json.loads(
        Path(text[1:]).read_text(encoding="utf-8") if text.startswith("@") else text
    )


def _coerce_value(value, kind):
    """Convert a string or parsed JSON `value` to the annotated type `kind`."""
    if isinstance(kind, types.UnionType):
        return None if value is None else _coerce_value(value, typing.get_args(kind)[0])
    if kind in (date, datetime, time):
        return kind.fromisoformat(value)
    if typing.get_origin(kind) is Mapping:
        return _parse_json_object(value)
    if dataclasses.is_dataclass(kind):
        field_types = typing.get_type_hints(kind)
        return kind(
            **{
                name: _coerce_value(v, field_types[name])
                for name, v in _parse_json_object(value).items()
            }
        )
    return kind(value)


def _make_option_parser(kind) -> Callable[[str], object]:
    def parse(text: str):
        try:
            return _coerce_value(text, kind)
        except KeyError as error:
            raise argparse.ArgumentTypeError(f"unknown setting {error}") from error
        except (OSError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse


def _describe_default(default) -> str | None:
    if dataclasses.is_dataclass(default):
        default = dataclasses.asdict(default)
    if isinstance(default, Mapping):
        return f"JSON or @file; default: {json.dumps(default, default=str)}"
    return None if default in (None, "") else f"default: {default}"


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        # A scheduled run must never use the fixed default date, or the default secret, which makes codes guessable.
        required = (
            parameter.default is parameter.empty
            or isinstance(parameter.default, date)
            or name == "secret"
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_make_option_parser(type_hints[name]),
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else _describe_default(parameter.default),
        )
    parser.add_argument(
        "--save-to", metavar="PATH", help="write the result as Parquet to a new path"
    )


def build_parser(jobs: Mapping[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer-retention jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> int:
    """Run one job, save its result or show its first rows, and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    save_to = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        result = jobs[name](build_session(f"holdfast {name}"), **options)
    except HoldfastError as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=False)
    return 0
