"""Record schemas, each an ordered mapping of column name to Spark SQL type.

Amounts are in dollars, distances are in miles, and timestamps are UTC, stored without a time zone.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

TRIP_SCHEMA: Schema = {
    "trip_id": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
    "payment_type": "string",
    "vendor_id": "string",
}

# Trip IDs are not unique, so the composite key includes the pickup time.
TRIP_KEY = ("trip_id", "pickup_datetime")

# Message payload fields. JSON has no timestamp or integer type, so these are strings and doubles.
WIRE_TRIP_SCHEMA: Schema = {
    "trip_id": "string",
    "pickup_datetime": "string",
    "dropoff_datetime": "string",
    "fare_amount": "double",
    "trip_distance": "double",
    "passenger_count": "double",
    "tip_amount": "double",
    "total_amount": "double",
    "payment_type": "string",
    "vendor_id": "string",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
}

PREDICTION_SCHEMA: Schema = {"is_anomaly": "boolean", "anomaly_score": "double"}

SCORED_TRIP_SCHEMA: Schema = {
    **TRIP_SCHEMA,
    "duration_seconds": "bigint",
    **PREDICTION_SCHEMA,
}

# Partition and offset uniquely identify a message within its topic.
PARTITION_OFFSET_SCHEMA: Schema = {"partition_no": "bigint", "msg_offset": "bigint"}

MESSAGE_SCHEMA: Schema = {
    **PARTITION_OFFSET_SCHEMA,
    "broker_time": "timestamp_ntz",
    "msg_key": "binary",
    "msg_value": "binary",
}

REJECTED_MESSAGE_SCHEMA: Schema = {**MESSAGE_SCHEMA, "reasons": "string"}

# Sort key that defines a total arrival order for messages across all partitions.
ARRIVAL_ORDER = ("broker_time", "partition_no", "msg_offset")

# Model input features. The order must match the feature indices in persisted trees.
FEATURES = (
    "fare_amount",
    "trip_distance",
    "duration_seconds",
    "passenger_count",
    "tip_amount",
    "fare_per_mile",
    "fare_per_minute",
)

MODEL_SCHEMA: Schema = {
    "model_id": "bigint",
    "trained_at": "timestamp_ntz",
    "n_trees": "int",
    "sample_size": "int",
    "contamination": "double",
    "random_state": "int",
    "threshold": "double",
    "feature_names": "array<string>",
}

# The root is node 1 and the children of node i are 2i and 2i + 1. A leaf has no split.
NODE_SCHEMA: Schema = {
    "tree_no": "bigint",
    "node_no": "bigint",
    "node_depth": "int",
    "node_size": "int",
    "feature_no": "int",
    "split_value": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and functions."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
