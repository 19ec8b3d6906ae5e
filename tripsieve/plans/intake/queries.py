"""Queries that decode, validate, assign IDs to, import, export and publish trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripsieve.jobs import imports, publish
from tripsieve.operators import features, identifiers, validation, wire
from tripsieve.schema import PARTITION_OFFSET_SCHEMA, TRIP_SCHEMA, WIRE_TRIP_SCHEMA
from tripsieve.sources import exports
from tripsieve.sources.dataset import SCORED_TRIPS_TABLE_SCHEMA, Dataset
from tripsieve.sources.scratch import create_scratch_directory, stored
from tripsieve.sources.topics import (
    ALERTS_TOPIC,
    NORMAL_TOPIC,
    TRIPS_TOPIC,
    FolderTopic,
)


def decode_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON message into loosely typed columns. All trip fields are null if it is ``malformed``."""
    return wire.decode(Dataset(spark, data_dir).spread("trip_messages")).select(
        *PARTITION_OFFSET_SCHEMA, "malformed", *WIRE_TRIP_SCHEMA
    )


def coerce_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast well-formed messages to the trip schema and round amounts, without applying validation rules."""
    decoded_df = wire.decode(Dataset(spark, data_dir).spread("trip_messages"))
    return wire.coerce_types(decoded_df.filter("NOT malformed")).select(
        *PARTITION_OFFSET_SCHEMA, *TRIP_SCHEMA
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that contain a valid trip, with fields cast and amounts rounded."""
    return wire.parse_valid_messages(Dataset(spark, data_dir).spread("trip_messages"))


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the trips table that pass validation, with amounts rounded."""
    return validation.filter_valid_trips(Dataset(spark, data_dir).table("trips"))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid field in the trips table with the rule it violates."""
    violations_df = validation.find_rule_violations(
        Dataset(spark, data_dir).table("trips")
    )
    return violations_df.select(
        "row_id", "field_name", "broken_rule", "trip_id", "faults"
    )


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's model features and its duration in whole seconds."""
    feature_cols = (expr.alias(name) for name, expr in features.of_trip().items())
    return validate_trips(spark, data_dir).select(
        "row_id",
        *feature_cols,
        features.duration_whole_seconds().alias("whole_seconds"),
    )


def assign_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing trip IDs and return each row's original and final ID."""
    trips_df = Dataset(spark, data_dir).table("trips")
    return identifiers.with_trip_ids(
        trips_df.selectExpr(
            "row_id", "trip_id AS given_id", "trip_id IS NULL AS assigned", "trip_id"
        )
    )


def import_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exported JSON files into a trips table, recording corrupt files separately."""
    scratch_dir = create_scratch_directory(spark, "import")
    files_df = Dataset(spark, data_dir).spread("trip_exports")
    return imports.import_files(
        files_df, f"{scratch_dir}/trips", f"{scratch_dir}/broken_files"
    )


def export_trips_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid trips as JSON Lines and read them back."""
    export_dir = f"{create_scratch_directory(spark, 'export')}/trips"
    exports.write_json_lines(
        validation.filter_valid_trips(Dataset(spark, data_dir).spread("trips")),
        export_dir,
    )
    return exports.read_json_lines(spark, export_dir)


def export_import_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the valid trips as JSON array files, re-import them and return the resulting table."""
    scratch_dir = create_scratch_directory(spark, "export")
    exports.write_array_files(
        validation.filter_valid_trips(Dataset(spark, data_dir).spread("trips")),
        f"{scratch_dir}/files",
    )
    files_df = exports.read_array_files(spark, f"{scratch_dir}/files")
    return imports.import_files(
        files_df, f"{scratch_dir}/trips", f"{scratch_dir}/broken_files"
    )


def publish_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all valid trips to the input topic and return its deserialized messages."""
    topic = FolderTopic(f"{create_scratch_directory(spark, 'publish')}/{TRIPS_TOPIC}")
    publish.publish(
        publish.prepare_outgoing_trips(
            Dataset(spark, data_dir).spread("trips"), limit=0
        ),
        topic,
    )
    return wire.deserialize(topic.read(spark))


def publish_first_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the earliest valid trips as a test load and return them with their send order."""
    earliest_df = stored(
        publish.prepare_outgoing_trips(
            Dataset(spark, data_dir).table("trips"), publish.DEFAULT_LIMIT
        )
    )
    publish.publish(
        earliest_df,
        FolderTopic(f"{create_scratch_directory(spark, 'publish')}/{TRIPS_TOPIC}"),
    )
    return earliest_df.selectExpr(
        "send_no", "row_id", "pickup_datetime", "trip_id AS msg_key"
    )


def repair_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair, republish and return invalid messages whose only errors are quoted numbers or incorrect key casing."""
    rejected_df = wire.refused(
        wire.decode_and_validate(Dataset(spark, data_dir).spread("trip_messages"))
    )
    scratch_dir = create_scratch_directory(spark, "repair")
    return publish.resend_repaired_rejects(
        rejected_df,
        FolderTopic(f"{scratch_dir}/{TRIPS_TOPIC}"),
        f"{scratch_dir}/resent",
    )


def route_scored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the alert and normal topics from the lake and return the messages from both."""
    scratch_dir = create_scratch_directory(spark, "route")
    topics = {
        name: FolderTopic(f"{scratch_dir}/{name}")
        for name in (ALERTS_TOPIC, NORMAL_TOPIC)
    }
    publish.route_scored_rows(
        Dataset(spark, data_dir).table("scored_trips"),
        topics[ALERTS_TOPIC],
        topics[NORMAL_TOPIC],
    )
    alerts_df, normal_df = (
        wire.deserialize(topic.read(spark), SCORED_TRIPS_TABLE_SCHEMA).select(
            lit(name).alias("topic"), "*"
        )
        for name, topic in topics.items()
    )
    return alerts_df.union(normal_df)
