"""Command-line interface. Run ``tarnhouse --help`` to list the commands."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tarnhouse.cli import catalog, jobs, streams, tables
from tarnhouse.errors import TarnhouseError
from tarnhouse.operators.ranking import PREVIEW_ROWS
from tarnhouse.session import build_session
from tarnhouse.tables import Version
from tarnhouse.workspace import removing_scratch


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and register all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tarnhouse", description="Lakehouse jobs on PySpark."
    )
    parser.add_argument(
        "--rows", type=int, default=PREVIEW_ROWS, help="result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (jobs, catalog, tables, streams):
        module.commands.register(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    num_rows = arguments.pop("rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tarnhouse").setLevel(logging.INFO)
    spark = build_session(f"tarnhouse {command.__name__}")
    try:
        with removing_scratch(spark):
            _show(command(spark, **arguments), num_rows)
    except (TarnhouseError, AnalysisException) as error:
        print(f"tarnhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _show(result: DataFrame | Version | None, rows: int) -> None:
    if isinstance(result, DataFrame):
        result.show(rows, truncate=False)
    elif isinstance(result, Version):
        print(result.summary())
