"""Generate a small synthetic test dataset with edge-case values, ties and hot keys."""

import random
from datetime import datetime, timedelta

from tests.builders import INF, NAN, make_message, make_payload, table
from tripsieve.forest.store import MODELS_TABLE, NODES_TABLE
from tripsieve.sources.dataset import TABLE_SCHEMAS

MIDNIGHT = datetime(2025, 6, 13)
TEXTS = [
    "",
    " ",
    "card",
    "CARD",
    "card ",
    "02",
    "a/b=%20",
    "é",
    "é",
    "～",
    "\U0001f695",
    "null",
    "x" * 400,
]
AMOUNTS = [
    0.0,
    -0.0,
    0.004,
    0.005,
    0.125,
    0.25,
    0.35,
    2.665,
    2.675,
    5.0,
    10.0,
    20.0,
    450.0,
    123456789.125,
]
SECONDS = [
    0,
    1e-6,
    -1e-6,
    0.5,
    30,
    -59.9,
    60,
    900,
    1800,
    1800.000001,
    3600,
    -3600,
    3600.000001,
    7200,
]
DAYS = [-1, 1, -7, -8, -31, -96, 142, -400, -30_000, 30_000]
NULLABLE_IN_LAKE = [
    "pickup_longitude",
    "dropoff_latitude",
    "total_amount",
    "payment_type",
    "vendor_id",
]


def write_edge_case_tables(
    spark, output_dir: str, models_from: str, seed: int = 0
) -> str:
    rng = random.Random(seed)

    def maybe_replace(default, edge_cases: list, probability: float = 0.5):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def add_jitter(timestamp: datetime) -> datetime:
        return timestamp + timedelta(seconds=rng.choice(SECONDS))

    def make_base_trip() -> dict:
        pickup = add_jitter(MIDNIGHT + timedelta(days=maybe_replace(0, DAYS, 0.3)))
        return {
            "trip_id": maybe_replace("TXN-00000000", TEXTS),
            "pickup_datetime": pickup,
            "dropoff_datetime": add_jitter(pickup),
            "pickup_longitude": maybe_replace(
                -73.9855, [-74.02, -73.93, -73.929, -73.985, -73.984, 0.0]
            ),
            "pickup_latitude": maybe_replace(40.7555, [40.68, 40.85, 40.756, 40.757]),
            "dropoff_longitude": maybe_replace(-73.96, [-74.02, 40.7], 0.1),
            "dropoff_latitude": maybe_replace(40.76, [40.85, 999.0], 0.1),
            "passenger_count": rng.choice([1, 1, 2, 9]),
            "trip_distance": maybe_replace(3.5, AMOUNTS),
            "fare_amount": maybe_replace(rng.randrange(500, 3000) / 100, AMOUNTS)
            * maybe_replace(1, [-1], 0.1),
            "tip_amount": maybe_replace(0.0, AMOUNTS, 0.3),
            "total_amount": rng.choice(AMOUNTS),
            "payment_type": maybe_replace("card", TEXTS),
            "vendor_id": maybe_replace("VN1", TEXTS),
        }

    def make_raw_trip() -> dict:
        bad_values = {
            float: [None, NAN, INF, -INF, -0.004, -0.005],
            int: [None, 0, 10, -1],
        }
        return {
            name: maybe_replace(value, bad_values.get(type(value), [None]), 0.02)
            for name, value in make_base_trip().items()
        }

    def make_lake_row() -> dict:
        prediction = {
            "is_anomaly": rng.random() < 0.4,
            "anomaly_score": rng.choice([-0.001, -0.375, -0.7, -0.705]),
        }
        missing_fields = dict.fromkeys(
            name for name in NULLABLE_IN_LAKE if rng.random() < 0.1
        )
        missing_fields |= maybe_replace({}, [{"pickup_latitude": NAN}], 0.05)
        return (
            make_base_trip()
            | prediction
            | missing_fields
            | {"batch_id": rng.randrange(4)}
        )

    def make_raw_message(offset: int) -> dict:
        type_mismatches = [
            {"vendor_id": 3},
            {"fare_amount": "1"},
            {"passenger_count": 9.9},
        ]
        payload = make_payload(
            **make_raw_trip() | maybe_replace({}, type_mismatches, 0.1)
        )
        payload = maybe_replace(
            payload, [None, b"", b"[]", b"{}", payload[:99], payload + b"}"], 0.1
        )
        broker_time = add_jitter(
            add_jitter(MIDNIGHT) + timedelta(days=maybe_replace(0, [-3, 1, 2], 0.3))
        )
        return make_message(
            offset, payload, broker_time, partition=maybe_replace(0, [1, 7])
        )

    keys = rng.sample(range(-500, 500), 800) + [2**62, -(2**62)]
    lake_rows = [make_lake_row() for _ in range(500)]
    vectors = [
        [
            maybe_replace(rng.gauss(5, 5), [None, NAN, 0.0], 0.03)
            for _ in range(maybe_replace(7, [0, 8], 0.1))
        ]
        for _ in keys
    ]
    rows_by_table = {
        "trips": [{"row_id": key} | make_raw_trip() for key in keys],
        "trip_labels": [
            {"row_id": key, "label": maybe_replace("normal", [None, "", "Normal"])}
            for key in range(0, 900, 2)
        ],
        "trip_messages": [
            make_raw_message(offset)
            for offset in rng.sample(range(65_000, 66_000), 700)
        ],
        "scored_trips": lake_rows + lake_rows[:50] + lake_rows[:1] * 250,
        "feature_rows": [
            {"vector_id": key, "features": maybe_replace(v, [None], 0.02)}
            for key, v in zip(keys, vectors)
        ],
        "trip_exports": [
            {
                "file_name": str(n),
                "file_text": f"[{make_payload(**make_raw_trip()).decode()}]",
            }
            for n in range(20)
        ],
    }
    sample_messages = rows_by_table["trip_messages"][:90]
    rows_by_table |= {
        "run_messages": sample_messages[:80],
        "run_lake": [
            message | row for message, row in zip(sample_messages[20:], lake_rows)
        ],
        "run_rejects": sample_messages[5:25],
        "run_outputs": [
            make_message(0, make_payload(**row))
            | {"topic": maybe_replace("taxi.normal", TEXTS)}
            for row in lake_rows[:80]
        ],
    }
    for name, schema in TABLE_SCHEMAS.items():
        table(spark, rows_by_table[name], schema).coalesce(3).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    for name in (MODELS_TABLE, NODES_TABLE):
        spark.read.parquet(f"{models_from}/{name}").write.parquet(
            f"{output_dir}/{name}"
        )
    return output_dir
