"""Shared CLI options and helpers for declaring subcommands."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.instants import parse_instant
from tidemark.functions.names import Database
from tidemark.sinks.destination import Destination
from tidemark.sources import tables
from tidemark.sources.logs import SINK_SERVICE, filter_sink_entries

Option = Callable[[Any], object]
Handler = Callable[[SparkSession, argparse.Namespace], int | None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. The handler's docstring is used as its help text."""

    name: str
    options: Sequence[Option]
    run: Handler

    def add_to(self, subparsers: Any) -> None:
        """Register the command with a parser."""
        summary = self.run.__doc__
        parser = subparsers.add_parser(self.name, help=summary, description=summary)
        for add_option in self.options:
            add_option(parser)
        parser.set_defaults(run=self.run)


def command(name: str, *options: Option) -> Callable[[Handler], Command]:
    """Return a decorator that wraps a handler function in a `Command`."""
    return lambda handler: Command(name, options, handler)


def optional(flag: str, description: str, **settings: Any) -> Option:
    """Declare an optional argument."""
    return lambda parser: parser.add_argument(flag, help=description, **settings)


def required(flag: str, description: str, **settings: Any) -> Option:
    """Declare a required argument."""
    return optional(flag, description, required=True, **settings)


def mutually_exclusive(*options: Option) -> Option:
    """Declare a mutually exclusive group that requires exactly one of ``options``."""

    def add_group(parser: argparse.ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        for add_option in options:
            add_option(group)

    return add_group


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


_DATABASE_KWARGS = {"type": Database.parse, "metavar": "projects/P/databases/D"}

PATH = required("--path", "folder of the writable destination")
MIGRATION_OPTIONS = (
    required("--source", "the source database", **_DATABASE_KWARGS),
    required("--destination", "the destination database", **_DATABASE_KWARGS),
    PATH,
)
SCAN = required("--scan", "Parquet scan responses")
FEED = required("--feed", "Parquet change feed")
SYNC_START = required("--sync-start", "ISO-8601 instant", type=parse_instant)
READ_TIME = required("--read-time", "ISO-8601 instant", type=parse_instant)
SOURCE_DOCS = required("--source-docs", "Parquet export of the source")
SERVICE = optional(
    "--service", "the live sink's service name in the log", default=SINK_SERVICE
)
LOG_OPTIONS = (
    required("--logs", "Parquet log entries, such as <destination>/log"),
    SERVICE,
)
TRIGGER_INTERVAL = optional(
    "--every", "keep running, with a batch every so many seconds", type=seconds
)
OUTPUT = required("--output", "folder of the store that receives the result")


def get_or_create_destination(
    spark: SparkSession, args: argparse.Namespace
) -> Destination:
    """Return the destination specified by `MIGRATION_OPTIONS`, creating it if needed."""
    return Destination.create(spark, args.path, args.source, args.destination)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from a Parquet export or a writable destination."""
    if Destination.exists(spark, path):
        return Destination.open(spark, path).documents()
    return tables.SOURCE_DOCS.read(spark, path)


def read_sink_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the sink log entries specified by `LOG_OPTIONS`."""
    return filter_sink_entries(tables.SINK_LOGS.read(spark, args.logs), args.service)
