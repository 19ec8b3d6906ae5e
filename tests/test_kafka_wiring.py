"""Test the publisher and detector against a fake, file-backed Spark Kafka connector."""

import pickle
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from tests.builders import OVERPRICED_FIELDS, make_trip, make_trips_df
from tests.support import collect_column
from tripsieve.jobs import publish
from tripsieve.sources import topics
from tripsieve.sources.topics import KafkaTopic
from tripsieve.streaming.detector import Outputs, start_detector
from tripsieve.streaming.runs import Schedule


def make_fake_connector() -> type[DataSource]:
    """Return a fake Kafka data source, defined locally so it is pickled by value for Spark workers."""

    def read_records(folder: Path) -> list[tuple]:
        records = [
            record
            for file in sorted(folder.glob("*"))
            for record in pickle.loads(file.read_bytes())
        ]
        return [
            (key, value, 0, offset, datetime.now(UTC))
            for offset, (key, value) in enumerate(records)
        ]

    class Endpoint:
        def __init__(self, options, topic_option: str):
            self.folder = Path(
                options["kafka.bootstrap.servers"], options[topic_option]
            )

    class Writer(Endpoint, DataSourceWriter):
        def write(self, rows):
            self.folder.mkdir(exist_ok=True)
            (self.folder / uuid.uuid4().hex).write_bytes(
                pickle.dumps([(row.key, row.value) for row in rows])
            )
            return WriterCommitMessage()

    class Reader(Endpoint, DataSourceReader):
        def read(self, partition):
            yield from read_records(self.folder)

    class StreamReader(Endpoint, DataSourceStreamReader):
        def initialOffset(self):
            return {self.folder.name: {"0": 0}}

        def latestOffset(self):
            return {self.folder.name: {"0": len(read_records(self.folder))}}

        def partitions(self, start, end):
            return [
                InputPartition(
                    slice(start[self.folder.name]["0"], end[self.folder.name]["0"])
                )
            ]

        def read(self, partition):
            yield from read_records(self.folder)[partition.value]

    class Connector(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return Reader(self.options, "subscribe")

        def streamReader(self, schema):
            assert int(self.options["maxOffsetsPerTrigger"]) > 0
            return StreamReader(self.options, "subscribe")

        def writer(self, schema, overwrite):
            assert self.options["kafka.acks"] == "all"
            return Writer(self.options, "topic")

    return Connector


def test_published_trips_are_routed_to_normal_and_alert_topics(
    spark, forest, folder, monkeypatch
):
    monkeypatch.setattr(topics, "KAFKA_FORMAT", "stand_in")
    spark.dataSource.register(make_fake_connector())
    topic, alerts, normal = (
        KafkaTopic(name, broker=folder) for name in ("trips", "alerts", "normal")
    )
    publish.publish(
        make_trips_df(
            spark, [make_trip(trip_id="a"), make_trip(trip_id="b", **OVERPRICED_FIELDS)]
        ),
        topic,
    )
    outputs = Outputs.under(f"{folder}/out", alerts, normal)
    schedule = Schedule(f"{folder}/checkpoint", "1 second")
    run = start_detector(spark, topic, forest, outputs, schedule)
    try:
        run.query.processAllAvailable()
    finally:
        run.stop()
    assert collect_column(outputs.lake.read(spark), "msg_offset") == [0, 1]
    assert (
        collect_column(normal.read(spark), "msg_key"),
        collect_column(alerts.read(spark), "msg_key"),
    ) == ([b"a"], [b"b"])
    assert (
        topic.backlog_meter(spark, schedule.checkpoint)(
            run.query.recentProgress[0].sources[0], 2
        )
        == 0
    )
