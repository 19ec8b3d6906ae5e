"""Builders for small test inputs. All trips and messages are synthetic."""

import json
from datetime import datetime, timedelta

import pyarrow as pa

from tripsieve.forest.model import Forest
from tripsieve.schema import FEATURES, MESSAGE_SCHEMA
from tripsieve.sources.dataset import SCORED_TRIPS_TABLE_SCHEMA, TRIPS_TABLE_SCHEMA
from tripsieve.sources.literals import create_small_dataframe

PICKUP_TIME = datetime(2024, 6, 15, 14, 30)
NAN, INF = float("nan"), float("inf")

# Field overrides that turn the default trip into an obvious anomaly.
OVERPRICED_FIELDS = {"fare_amount": 450.0, "trip_distance": 0.2}

_NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int64(),
        "node_no": pa.int64(),
        "node_depth": pa.int32(),
        "node_size": pa.int32(),
        "feature_no": pa.int32(),
        "split_value": pa.float64(),
    }
)


def pickup_plus(**offset) -> datetime:
    return PICKUP_TIME + timedelta(**offset)


def make_trip(**overrides) -> dict:
    """Build a normal 20-minute trip with optional field overrides."""
    pickup = overrides.get("pickup_datetime")
    return {
        "trip_id": "TXN-0A1B2C3D",
        "pickup_datetime": PICKUP_TIME,
        "dropoff_datetime": (pickup if isinstance(pickup, datetime) else PICKUP_TIME)
        + timedelta(minutes=20),
        "pickup_longitude": -73.985,
        "pickup_latitude": 40.748,
        "dropoff_longitude": -73.961,
        "dropoff_latitude": 40.762,
        "passenger_count": 2,
        "trip_distance": 3.5,
        "fare_amount": 15.0,
        "tip_amount": 3.0,
        "total_amount": 18.0,
        "payment_type": "card",
        "vendor_id": "VN1",
    } | overrides


def make_scored_trip(**overrides) -> dict:
    return make_trip(
        **{"is_anomaly": False, "anomaly_score": -0.4, "batch_id": 1} | overrides
    )


def make_alert(**overrides) -> dict:
    return make_scored_trip(**{"is_anomaly": True, "anomaly_score": -0.7} | overrides)


def make_payload(**overrides) -> bytes:
    return json.dumps(make_trip(**overrides), default=datetime.isoformat).encode()


def make_message(
    offset: int,
    value: bytes | None,
    broker_time: datetime = PICKUP_TIME,
    partition: int = 0,
    key: bytes | None = None,
):
    return {
        "partition_no": partition,
        "msg_offset": offset,
        "broker_time": broker_time,
        "msg_key": key,
        "msg_value": value,
    }


def table(spark, rows, schema):
    return create_small_dataframe(
        spark, [[row[name] for name in schema] for row in rows], schema
    )


def make_trips_df(spark, trips):
    return table(
        spark,
        [{"row_id": row_id} | row for row_id, row in enumerate(trips)],
        TRIPS_TABLE_SCHEMA,
    )


def make_lake_df(spark, rows):
    return table(spark, rows, SCORED_TRIPS_TABLE_SCHEMA)


def make_messages_df(spark, messages):
    """Build a DataFrame from message dicts or raw payloads. Raw payloads use their index as the offset."""
    return table(
        spark,
        [
            m if isinstance(m, dict) else make_message(i, m)
            for i, m in enumerate(messages)
        ],
        MESSAGE_SCHEMA,
    )


def make_matrix_df(spark, points, feature_names=FEATURES):
    schema = {"row_id": "bigint"} | dict.fromkeys(feature_names, "double")
    return create_small_dataframe(
        spark,
        [[row_id, *map(float, point)] for row_id, point in enumerate(points)],
        schema,
    )


def make_node_table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_NODE_SCHEMA.names, row)) for row in rows], _NODE_SCHEMA
    )


def make_tiny_forest() -> Forest:
    """Build a two-tree forest. The default trip scores -0.3773 and the overpriced trip scores -0.6877."""
    nodes = [
        (0, 1, 0, 4, 0, 100.0),
        (0, 2, 1, 3, None, None),
        (0, 3, 1, 1, None, None),
        (1, 1, 0, 4, 5, 50.0),
        (1, 2, 1, 3, 2, 1200.0),
        (1, 3, 1, 1, None, None),
        (1, 4, 2, 2, None, None),
        (1, 5, 2, 1, None, None),
    ]
    return Forest(
        make_node_table(nodes),
        FEATURES,
        2,
        4,
        contamination=0.05,
        random_state=0,
        threshold=-0.6,
    )
