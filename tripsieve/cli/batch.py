"""CLI commands for batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from tripsieve.cli.options import (
    DETECTOR_OUTPUT,
    Options,
    Parser,
    add_command,
    detector_outputs,
    load_forest,
    model_option,
    open_topic,
    output_option,
    read_trips,
    topic_options,
    trips_option,
)
from tripsieve.forest.model import DEFAULTS, ForestSettings
from tripsieve.forest.store import ModelStore
from tripsieve.jobs import imports, rewrite
from tripsieve.jobs import publish as publishing
from tripsieve.jobs import retrain as retraining
from tripsieve.jobs import train as training
from tripsieve.jobs.backfill import Backfill
from tripsieve.modelling import evaluation
from tripsieve.operators import detection, features, sampling, validation
from tripsieve.plans.catalog import QUERIES
from tripsieve.sources import exports, lake
from tripsieve.sources.lake import VersionedLake
from tripsieve.streaming import reconcile as reconciliation


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, train, trips_option, model_option)
    parser.add_argument(
        "--trees", type=int, default=DEFAULTS.n_trees, help="number of trees"
    )
    parser.add_argument(
        "--sample-size",
        type=int,
        default=DEFAULTS.sample_size,
        help="training rows per tree",
    )
    parser.add_argument(
        "--contamination",
        type=float,
        default=DEFAULTS.contamination,
        help="share of rows to flag",
    )
    parser.add_argument(
        "--seed", type=int, default=DEFAULTS.seed, help="seed of every draw"
    )
    parser.add_argument(
        "--normal",
        type=int,
        default=training.TrainingSettings.n_normal,
        help="untouched rows",
    )
    parser.add_argument(
        "--anomalous",
        type=int,
        default=training.TrainingSettings.n_anomalous,
        help="injected rows",
    )
    parser.add_argument(
        "--sample",
        help="folder for a JSON sample of 50 trips (by default inside the model folder)",
    )
    parser.add_argument(
        "--keep-earlier",
        action="store_true",
        help="add a version instead of replacing the model",
    )

    parser = add_command(
        subparsers, retrain, _lake_option, trips_option, model_option, output_option
    )
    parser.add_argument(
        "--labels",
        required=True,
        help="Parquet table of row_id and label for some of the trips",
    )

    parser = add_command(subparsers, publish, trips_option, topic_options)
    parser.add_argument(
        "--limit",
        type=int,
        default=publishing.DEFAULT_LIMIT,
        help="earliest trips to send; 0 for all",
    )
    parser.add_argument(
        "--spike-rate",
        type=float,
        default=0.0,
        help="share of trips to turn into fare spikes",
    )

    add_command(subparsers, score, trips_option, model_option, output_option)
    parser = add_command(subparsers, export_json, trips_option, output_option)
    parser.add_argument(
        "--limit", type=int, default=0, help="earliest trips to export; 0 for all"
    )
    parser.add_argument(
        "--lines",
        action="store_true",
        help="write one object per line instead of arrays",
    )
    add_command(subparsers, import_json, output_option).add_argument(
        "--files", required=True, help="folder to import"
    )

    parser = add_command(
        subparsers, backfill, trips_option, model_option, output_option
    )
    parser.add_argument("--max-months", type=int, help="stop after this many months")
    parser.add_argument(
        "--redo",
        nargs="+",
        metavar="YYYY-MM",
        help="write just these months, finished or not",
    )

    add_command(subparsers, route, _lake_option, topic_options)
    add_command(subparsers, compact, _lake_option, output_option)
    add_command(subparsers, rescore, _lake_option, model_option, output_option)
    parser = add_command(subparsers, merge, _lake_option, model_option, topic_options)
    parser.add_argument(
        "--rejects", required=True, help="table for the invalid messages"
    )

    add_command(subparsers, repair, topic_options).add_argument(
        "--rejects", required=True, help="rejected messages"
    )

    parser = add_command(subparsers, reconcile, topic_options)
    parser.add_argument(
        "--output", default=DETECTOR_OUTPUT, help="the detector's output folder"
    )

    parser = add_command(subparsers, query)
    parser.add_argument(
        "name", choices=list(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, help="data folder")
    parser.add_argument(
        "--output",
        help="write the result here as Parquet, instead of showing its first rows",
    )


def train(spark: SparkSession, options: Options) -> None:
    """Train a model on a sample of trips with injected anomalies, and save it."""
    settings = training.TrainingSettings(
        model_path=options.model,
        sample_path=options.sample or f"{options.model}/sample",
        forest=ForestSettings(
            options.trees, options.sample_size, options.contamination, options.seed
        ),
        n_normal=options.normal,
        n_anomalous=options.anomalous,
        keep_earlier=options.keep_earlier,
    )
    training.train(read_trips(spark, options), settings)


def retrain(spark: SparkSession, options: Options) -> None:
    """Train a candidate model on a lake, and release it as the next version if it ranks the labelled trips better."""
    features_df = features.trip_matrix(
        validation.filter_valid_trips(read_trips(spark, options)), "row_id"
    )
    labelled_df = evaluation.join_labels(
        features_df, spark.read.parquet(options.labels).select("row_id", "label")
    )
    retraining.retrain(
        ModelStore(spark, options.model),
        _read_lake(spark, options),
        labelled_df,
        options.output,
    )


def publish(spark: SparkSession, options: Options) -> None:
    """Send the valid trips to the input topic as keyed JSON."""
    outgoing_df = publishing.prepare_outgoing_trips(
        read_trips(spark, options), options.limit, options.spike_rate
    )
    publishing.publish(outgoing_df, open_topic(options, options.input_topic))


def score(spark: SparkSession, options: Options) -> None:
    """Score the valid trips and write the result records as Parquet."""
    scored_df = detection.score_trips(
        validation.filter_valid_trips(read_trips(spark, options)),
        load_forest(spark, options),
    )
    detection.to_result_records(scored_df, "row_id").write.parquet(options.output)


def export_json(spark: SparkSession, options: Options) -> None:
    """Write the valid trips as JSON files that import-json can read."""
    trips_df = validation.filter_valid_trips(read_trips(spark, options))
    write = exports.write_json_lines if options.lines else exports.write_array_files
    write(
        (
            sampling.get_earliest_trips(trips_df, options.limit)
            if options.limit
            else trips_df
        ),
        options.output,
    )


def import_json(spark: SparkSession, options: Options) -> None:
    """Import files that each contain a JSON array of trips, and record which files are invalid."""
    files_df = exports.read_array_files(spark, options.files)
    imports.import_files(
        files_df, f"{options.output}/trips", f"{options.output}/broken_files"
    )


def backfill(spark: SparkSession, options: Options) -> None:
    """Score historical trips and write them to a lake, skipping completed months."""
    job = Backfill(spark, options.output)
    trips_df = read_trips(spark, options)
    forest = load_forest(spark, options)
    if options.redo:
        job.write_months(trips_df, forest, [f"{month}-01" for month in options.redo])
    else:
        job.run(trips_df, forest, options.max_months)


def route(spark: SparkSession, options: Options) -> None:
    """Republish scored trips from a lake to the alert and normal topics."""
    alerts_topic = open_topic(options, options.alerts_topic)
    normal_topic = open_topic(options, options.normal_topic)
    publishing.route_scored_rows(_read_lake(spark, options), alerts_topic, normal_topic)


def compact(spark: SparkSession, options: Options) -> None:
    """Deduplicate a lake to one row per trip and write it as the next version in the output folder."""
    rewrite.compact(VersionedLake(options.output), _read_lake(spark, options))


def rescore(spark: SparkSession, options: Options) -> None:
    """Rescore a lake with the latest model and write it as the next version in the output folder."""
    rewrite.rescore(
        VersionedLake(options.output),
        _read_lake(spark, options),
        load_forest(spark, options),
    )


def merge(spark: SparkSession, options: Options) -> None:
    """Upsert messages from the input topic into a compacted lake, creating its next version."""
    messages_df = open_topic(options, options.input_topic).read(spark)
    rewrite.upsert_messages(
        VersionedLake(options.lake),
        messages_df,
        load_forest(spark, options),
        options.rejects,
    )


def repair(spark: SparkSession, options: Options) -> None:
    """Repair messages rejected only for quoted numbers or key casing, and resend each to the input topic once."""
    topic = open_topic(options, options.input_topic)
    publishing.resend_repaired_rejects(
        spark.read.parquet(options.rejects),
        topic,
        f"{options.rejects.rstrip('/')}_resent",
    )


def reconcile(spark: SparkSession, options: Options) -> None:
    """Compare a detector's outputs with its input topic to find missing or duplicate messages."""
    reconciliation.reconcile(
        spark, open_topic(options, options.input_topic), detector_outputs(options)
    ).show()


def query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query over a data folder."""
    result_df = QUERIES[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _lake_option(parser: Parser) -> None:
    parser.add_argument(
        "--lake", required=True, help="a lake, or a folder of lake versions"
    )


def _read_lake(spark: SparkSession, options: Options) -> DataFrame:
    versioned_lake = VersionedLake(options.lake)
    return lake.read(
        spark,
        (
            versioned_lake.current(spark)
            if versioned_lake.numbers(spark)
            else options.lake
        ),
    )
