"""Command-line interface. See ``python -m tripsieve COMMAND --help`` for usage."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripsieve.cli import batch, streams
from tripsieve.forest.model import ModelError
from tripsieve.streaming.detector import InvalidMessageError


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripsieve",
        description="Find anomalous taxi trips. Options can also come from a file: @FILE, with one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    batch.add_commands(subparsers)
    streams.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all Spark settings come from ``spark-submit`` or Spark's defaults."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripsieve").setLevel(options.log_level)
    try:
        options.command(
            SparkSession.builder.appName("tripsieve").getOrCreate(), options
        )
    except (
        ModelError,
        InvalidMessageError,
        FileExistsError,
        FileNotFoundError,
        ValueError,
    ) as error:
        raise SystemExit(f"tripsieve: {error}") from error
