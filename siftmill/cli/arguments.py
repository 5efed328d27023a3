"""Subcommand registration and shared CLI arguments."""

import argparse
import datetime
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from siftmill.plans.results import JobResult
from siftmill.sources.delimited import Dialect

Argument = Callable[[argparse.ArgumentParser], object]
Runner = Callable[[SparkSession, argparse.Namespace], JobResult | None]


def make_argument(*names: str, **kwargs: Any) -> Argument:
    """Define a reusable argument, taking the same parameters as ``add_argument``."""
    return lambda parser: parser.add_argument(*names, **kwargs)


def date_argument(name: str, help: str, **kwargs: Any) -> Argument:
    """Define a date argument in ``yyyy-MM-dd`` format."""
    return make_argument(
        name, type=datetime.date.fromisoformat, metavar="DATE", help=help, **kwargs
    )


def source_argument(name: str, description: str) -> Argument:
    """Define an input argument that accepts CSV files, Parquet files or a catalog table."""
    return make_argument(
        name, help=f"{description}, as csv:PATH, parquet:PATH or table:NAME"
    )


@dataclass(frozen=True)
class Command:
    """A subcommand named after its function, with that function's docstring as its help text."""

    run: Runner
    arguments: tuple[Argument, ...]

    def add_to(self, subparsers: Any) -> None:
        name = self.run.__name__.replace("_", "-")
        summary = self.run.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(run=self.run)
        for add_argument in self.arguments:
            add_argument(parser)


@dataclass
class CommandRegistry:
    """Registry of the subcommands defined in a module."""

    declared: list[Command] = field(default_factory=list)

    def add(self, *arguments: Argument) -> Callable[[Runner], Runner]:
        """Return a decorator that registers a function as a subcommand with these arguments."""

        def register(run: Runner) -> Runner:
            self.declared.append(Command(run, arguments))
            return run

        return register

    def __iter__(self) -> Iterator[Command]:
        return iter(self.declared)


SOURCE_ARG = make_argument("source", help="input file or folder")
OUTPUT_ARG = make_argument(
    "output", help="folder for the results; a rerun replaces them"
)


def csv_options(parser: argparse.ArgumentParser) -> None:
    """Add the CSV options read by ``dialect_from_args``."""
    parser.add_argument("--delimiter", default=",", help="field separator")
    parser.add_argument(
        "--line-breaks",
        action=argparse.BooleanOptionalAction,
        help="whether fields may hold line breaks; saying so saves a scan",
    )
    parser.add_argument(
        "--null",
        action="append",
        default=[],
        metavar="TEXT",
        help="read TEXT as missing",
    )


def dialect_from_args(args: argparse.Namespace) -> Dialect:
    """Build a CSV dialect from the parsed arguments."""
    return Dialect(args.line_breaks, tuple(args.null), args.delimiter)
