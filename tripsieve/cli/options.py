"""Options and helpers shared by CLI commands."""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripsieve.forest.model import Forest
from tripsieve.forest.store import ModelStore
from tripsieve.schema import to_ddl
from tripsieve.sources import topics
from tripsieve.sources.dataset import TRIPS_TABLE_SCHEMA
from tripsieve.sources.topics import FolderTopic, KafkaTopic, Topic
from tripsieve.streaming.detector import Outputs

DETECTOR_OUTPUT = "data/output"

Options = argparse.Namespace
Parser = argparse.ArgumentParser


def add_command(
    subparsers,
    handler: Callable[[SparkSession, Options], None],
    *option_groups: Callable[[Parser], None],
) -> Parser:
    """Register a subcommand with shared option groups, using the handler's name and its docstring as help text."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name,
        help=handler.__doc__,
        description=handler.__doc__,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    parser.set_defaults(command=handler)
    for add_options in option_groups:
        add_options(parser)
    return parser


def trips_option(parser: Parser) -> None:
    parser.add_argument(
        "--trips",
        required=True,
        help="Parquet table of the trip fields and a unique row_id",
    )


def model_option(parser: Parser) -> None:
    parser.add_argument(
        "--model", default="models/isolation_forest", help="model folder"
    )


def output_option(parser: Parser) -> None:
    parser.add_argument("--output", required=True, help="folder to write to")


def topic_options(parser: Parser) -> None:
    backend_group = parser.add_mutually_exclusive_group()
    backend_group.add_argument(
        "--broker", default=topics.BROKER, help="Kafka bootstrap servers"
    )
    backend_group.add_argument(
        "--topics-dir", help="keep the topics as folders here, instead of on a broker"
    )
    parser.add_argument(
        "--input-topic", default=topics.TRIPS_TOPIC, help="topic of raw trips"
    )
    parser.add_argument(
        "--normal-topic", default=topics.NORMAL_TOPIC, help="topic of unflagged trips"
    )
    parser.add_argument(
        "--alerts-topic", default=topics.ALERTS_TOPIC, help="topic of flagged trips"
    )
    parser.add_argument(
        "--topic-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option for Spark's Kafka or file source, such as maxOffsetsPerTrigger",
    )


def read_trips(spark: SparkSession, options: Options) -> DataFrame:
    return spark.read.schema(to_ddl(TRIPS_TABLE_SCHEMA)).parquet(options.trips)


def load_forest(spark: SparkSession, options: Options) -> Forest:
    return ModelStore(spark, options.model).newest()


def open_topic(options: Options, name: str) -> Topic:
    if options.topics_dir:
        return FolderTopic(f"{options.topics_dir}/{name}", dict(options.topic_option))
    return KafkaTopic(name, options.broker, dict(options.topic_option))


def detector_outputs(options: Options) -> Outputs:
    alerts_topic = open_topic(options, options.alerts_topic)
    normal_topic = open_topic(options, options.normal_topic)
    return Outputs.under(options.output, alerts_topic, normal_topic)
