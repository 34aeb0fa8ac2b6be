"""Validate, archive, clean and serve a feed of pins."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedclean.commands import COMMANDS
from feedclean.plans import all_plans
from feedclean.schema import REQUEST_SCHEMA, TAKEDOWN_SCHEMA
from feedclean.session import build_session
from feedclean.sources import addresses
from feedclean.sources.archive import Archive
from feedclean.sources.tables import DayPartitionedTable, FolderTable, Table
from feedclean.sources.topics import LandingFolder, Topic
from feedclean.streaming.running import Progress, await_all

_TOPIC_HELP = "kafka://host:port/topic, or a folder"
_SETTINGS_HELP = (
    "a JSON file of options and credentials: jdbc, kafka, files, archive and spark"
)

# Option help text, keyed by parameter type, or by parameter name for DataFrames.
_HELP = {
    Topic: _TOPIC_HELP,
    Table: "<JDBC URL>#table, or a folder",
    FolderTable: "the folder of a table",
    DayPartitionedTable: "the folder of a daily table",
    Archive: "the folder that holds raw_data",
    date: "YYYY-MM-DD",
    "messages": _TOPIC_HELP,
    "objects": "the folder that holds raw_data, with one record per object",
    "requests": f"JSON files (*.json) with a body per line, or Parquet files of {REQUEST_SCHEMA}",
    "records": "raw records: JSON files (*.json), an archive, a table or Parquet files",
    "served": "the serving table: <JDBC URL>#table, a folder or Parquet files",
    "rule_table": "a table or Parquet files with the columns field_name and placeholder",
    "takedowns": f"Parquet files of {TAKEDOWN_SCHEMA}",
    "rejected": "the table of rejected requests, or Parquet files of any requests",
    "arrivals": "a table or Parquet files with the columns seq and arrived_ts",
    "attempts": "a table or Parquet files of the daily task's attempts",
}


def _get_description(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def _get_summary(function: Callable) -> str:
    return _get_description(function).splitlines()[0]


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return a parameter's annotated type, ignoring a trailing ``| None``."""
    return next(iter(get_args(parameter.annotation)), parameter.annotation)


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for name, parameter in inspect.signature(command).parameters.items():
        param_type = _get_parameter_type(parameter)
        if param_type is Progress:
            parser.add_argument(
                "--checkpoint", required=True, help="where progress is kept"
            )
            parser.add_argument(
                "--every", help="keep running at an interval, such as '1 minute'"
            )
        elif param_type is not SparkSession:
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                type={date: date.fromisoformat, int: int}.get(param_type, str),
                help=_HELP.get(name if param_type is DataFrame else param_type),
            )
    parser.add_argument("--settings", type=Path, help=_SETTINGS_HELP)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry, using docstrings as help text."""
    parser = argparse.ArgumentParser(prog="feedclean", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_summary(command),
            description=_get_description(command),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, command)
    plan_lines = (
        f"  {name}: {_get_summary(plan)}" for name, plan in sorted(all_plans().items())
    )
    subparsers.choices["plan"].epilog = "\n".join(["plans:", *plan_lines])
    return parser


class _ArgumentResolver:
    """Convert parsed CLI options to the types that a command's parameters expect."""

    def __init__(
        self, spark: SparkSession, options: argparse.Namespace, settings: Mapping
    ):
        self._spark = spark
        self._options = options
        self._jdbc = settings.get("jdbc")
        self._kafka = settings.get("kafka")
        self._files = settings.get("files")
        self._archive = settings.get("archive")

    def argument(self, parameter: inspect.Parameter) -> object:
        param_type = _get_parameter_type(parameter)
        value = getattr(self._options, parameter.name, None)
        if param_type is SparkSession:
            return self._spark
        if param_type is Progress:
            return Progress(self._options.checkpoint, self._options.every)
        if value is None:
            return parameter.default
        if param_type is DataFrame:
            return self._frame(parameter.name, value)
        if param_type is Topic:
            return self._topic(value)
        if param_type is Table:
            return addresses.open_table(self._spark, value, self._jdbc)
        if param_type is Archive:
            return Archive(self._spark, value, self._archive)
        return (
            param_type(self._spark, value)
            if param_type in (DayPartitionedTable, FolderTable)
            else value
        )

    def _topic(self, address: str) -> Topic:
        return addresses.open_topic(self._spark, address, self._kafka, self._files)

    def _frame(self, name: str, address: str) -> DataFrame:
        is_streaming = "checkpoint" in self._options
        match name:
            case "messages":
                return self._topic(address).read()
            case "objects":
                return Archive(self._spark, address).read_objects()
            case "requests":
                return addresses.read_requests(
                    self._spark, address, self._files, as_stream=is_streaming
                )
            case "takedowns":
                source = LandingFolder(
                    self._spark, address, TAKEDOWN_SCHEMA, self._files
                )
                return source.read_stream() if is_streaming else source.read()
            case "records":
                return addresses.read_records(self._spark, address, self._jdbc)
            case _:
                return addresses.read_rows(self._spark, address, self._jdbc)


def _read_settings(path: Path | None) -> dict[str, dict[str, str]]:
    """Read JSON settings by section, converting values to strings for use as Spark options."""
    sections = json.loads(path.read_text(encoding="utf-8")) if path else {}
    return {
        name: {
            key: x if isinstance(x, str) else json.dumps(x)
            for key, x in section.items()
        }
        for name, section in sections.items()
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then await its streaming queries or print its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedclean").setLevel(logging.INFO)
    settings = _read_settings(options.settings)
    spark = build_session(f"feedclean {options.command}", settings.get("spark"))
    command = COMMANDS[options.command]
    resolver = _ArgumentResolver(spark, options, settings)
    match command(
        *map(resolver.argument, inspect.signature(command).parameters.values())
    ):
        case DataFrame() as df:
            df.show()
        case StreamingQuery() as query:
            await_all(query)
        case [_, *_] as lines:
            print(*lines, sep="\n")
