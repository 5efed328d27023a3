"""Command-line interface: ``siftmill <job> ...`` runs a job and prints its metrics as JSON."""

import argparse
import json
import logging
from collections.abc import Sequence

import siftmill
from siftmill.cli import batch, dated, estimates, live
from siftmill.errors import DataError
from siftmill.plans.results import log
from siftmill.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="siftmill", description=siftmill.__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for command in (
        *batch.commands,
        *dated.commands,
        *estimates.commands,
        *live.commands,
    ):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return its exit code: 1 for invalid input or an output path conflict."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(build_session(master=args.master), args)
    except (DataError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        print(json.dumps({"outputs": list(result.outputs), **result.figures}))
    return 0
