"""Command-line interface. Commands exit with 1 on a failed check and 2 on invalid arguments."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidemark.cli import checking, inspecting, moving
from tidemark.plans.cutover import BackfillTooEarlyError
from tidemark.session import build_session
from tidemark.sinks.destination import InvalidDestinationError


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and register all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tidemark",
        description="Migrate a document database while it stays in use.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (moving, checking, inspecting):
        for command in module.COMMANDS:
            command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Arguments are validated before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return args.run(spark or build_session(), args) or 0
    except (BackfillTooEarlyError, InvalidDestinationError) as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")
