"""Tests for the Kafka and MongoDB integrations, using file-backed fake data sources.

The fakes use the same option names and record schemas as the real connectors. The tests cover
how this library uses the connectors, not the connectors themselves.
"""

import json
import pickle
import sys
import uuid
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from barograph import schemas
from barograph.operators.history import load_history
from barograph.operators.messages import decode_messages
from barograph.plans.expected import load_expected_sql
from barograph.plans.timeline import NOW
from barograph.sources import topics
from barograph.sources.documents import MongoDocuments
from barograph.sources.stores import MongoStore
from barograph.sources.tables import Tables
from barograph.streaming.ingest import (
    IngestStores,
    publish_responses,
    run_ingest,
    run_publisher,
)
from tests.builders import CALM_READING, at, reading, table
from tests.comparison import assert_matches_sql, collect_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PickledRowStore:
    def __init__(self, *parts):
        self.folder = Path(*parts)

    def write(self, rows):
        self.folder.mkdir(parents=True, exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_bytes(pickle.dumps(list(rows)))
        return WriterCommitMessage()

    def rows(self):
        files = sorted(self.folder.iterdir())
        return [row for file in files for row in pickle.loads(file.read_bytes())]


class Writer(PickledRowStore, DataSourceWriter):
    pass


class StreamWriter(PickledRowStore, DataSourceStreamWriter):
    pass


class Reader(PickledRowStore, DataSourceReader):
    def read(self, partition):
        return iter(self.rows())


class KafkaRecords(PickledRowStore):
    def rows(self):
        sent_at = datetime(2024, 1, 31)
        return [
            (value, 0, offset, sent_at)
            for offset, (value,) in enumerate(super().rows())
        ]


class KafkaBatchReader(KafkaRecords, Reader):
    pass


class KafkaStreamReader(KafkaRecords, SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        records = self.rows()
        return iter(records[start["offset"] :]), {"offset": len(records)}

    def readBetweenOffsets(self, start, end):
        return self.read(start)[0]


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return "value binary, partition int, offset bigint, timestamp timestamp"

    def address(self, topic_option):
        return self.options["kafka.bootstrap.servers"], self.options[topic_option]

    def writer(self, schema, overwrite):
        assert schema.simpleString() == "struct<value:binary>"
        return Writer(*self.address("topic"))

    def streamWriter(self, schema, overwrite):
        return StreamWriter(*self.address("topic"))

    def reader(self, schema):
        return KafkaBatchReader(*self.address("subscribe"))

    def simpleStreamReader(self, schema):
        return KafkaStreamReader(*self.address("subscribe"))


def evaluate_expression(expression, scope):
    """Evaluate a MongoDB aggregation expression. Supports only the operators this library uses."""
    if isinstance(expression, list):
        return [evaluate_expression(item, scope) for item in expression]
    if not isinstance(expression, dict):
        return (
            scope.get(expression[1:]) if str(expression).startswith("$") else expression
        )
    ((operator, operand),) = expression.items()
    if operator == "$filter":
        pairs = evaluate_expression(operand["input"], scope)
        return [
            pair
            for pair in pairs
            if evaluate_expression(operand["cond"], {"$this.k": pair[0]})
        ]
    value = evaluate_expression(
        operand["input"] if operator == "$convert" else operand, scope
    )
    return {
        "$convert": lambda: None if value is None else str(value),
        "$type": lambda: {datetime: "date", str: "string"}.get(type(value)),
        "$cond": lambda: value[1] if value[0] else value[2],
        "$eq": lambda: value[0] == value[1],
        "$in": lambda: value[0] in value[1],
        "$not": lambda: not value[0],
        "$objectToArray": lambda: list(value.items()),
        "$arrayToObject": lambda: json.dumps(dict(value)),
    }[operator]()


def is_at_or_after(timestamp, bound):
    """Check whether timestamp >= bound. As in MongoDB, only values of the bound's type match."""
    if isinstance(bound, str):
        return isinstance(timestamp, str) and timestamp >= bound
    bound_ms = int(bound["$date"]["$numberLong"])
    return isinstance(timestamp, datetime) and timestamp.timestamp() * 1000 >= bound_ms


class DocumentReader(DataSourceReader):
    def __init__(self, folder, stages, names):
        self.folder, self.names = folder, names
        self.stages = {name: stage[name] for stage in stages for name in stage}

    def read(self, partition):
        or_clauses = self.stages.get("$match", {}).get("$or", [])
        projection = self.stages.get(
            "$project", {name: f"${name}" for name in self.names}
        )
        for document in (row.asDict() for row in self.folder.rows()):
            matches = [
                is_at_or_after(document["timestamp"], clause["timestamp"]["$gte"])
                for clause in or_clauses
            ]
            if any(matches) or not or_clauses:
                scope = {**document, "$ROOT": document}
                yield tuple(
                    evaluate_expression(projection[name], scope) for name in self.names
                )


class FakeMongoDataSource(DataSource):
    @classmethod
    def name(cls):
        return "mongodb"

    def address(self):
        return [
            self.options[name] for name in ("connection.uri", "database", "collection")
        ]

    def reader(self, schema):
        stages = json.loads(self.options.get("aggregation.pipeline", "[]"))
        return DocumentReader(PickledRowStore(*self.address()), stages, schema.names)

    def writer(self, schema, overwrite):
        return Writer(*self.address())

    def streamWriter(self, schema, overwrite):
        return StreamWriter(*self.address())


@pytest.fixture
def stand_ins(spark, monkeypatch):
    spark.dataSource.register(FakeKafkaDataSource)
    spark.dataSource.register(FakeMongoDataSource)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", FakeKafkaDataSource.name())


@pytest.mark.usefixtures("stand_ins")
def test_responses_reach_history_view_via_kafka_and_mongodb(
    spark, small_tables, tmp_path, subscription
):
    tables = Tables(spark, small_tables)
    topic = topics.KafkaTopic(f"{tmp_path}/broker", "weather")
    archive = MongoDocuments(f"{tmp_path}/server", "weather", "readings")
    publish_responses(spark, tables.response_store(), topic)
    run_ingest(spark, topic, IngestStores(archive=archive), subscription)
    history_df = load_history(spark, archive, "24h", tables.watchlist(), NOW)
    assert (
        history_df.select("object_id").distinct().count()
        == history_df.filter("extra IS NULL").count()
    )
    history_df = history_df.drop("object_id", "extra")
    assert (
        assert_matches_sql(
            history_df, load_expected_sql()["responses_to_history"], small_tables
        )
        > 0
    )


@pytest.mark.usefixtures("stand_ins")
def test_stream_published_topic_can_be_batch_copied_to_mongodb(
    spark, small_tables, tmp_path
):
    topic = topics.KafkaTopic(f"{tmp_path}/broker", "weather")
    target_store = MongoStore(
        f"{tmp_path}/server", "weather", "readings", schemas.READING
    )
    response_store = Tables(spark, small_tables).response_store()
    run_publisher(spark, response_store, topic, f"{tmp_path}/progress")
    target_store.append(decode_messages(topic.read(spark)))
    expected_sql = load_expected_sql()["publish_weather_messages"]
    assert assert_matches_sql(target_store.read(spark), expected_sql, small_tables) > 0


@pytest.mark.usefixtures("stand_ins")
def test_mongodb_range_filter_matches_date_and_string_timestamps(spark, tmp_path):
    store = MongoDocuments(f"{tmp_path}/server", "weather", "readings")
    date_rows = [reading(0, _id="date"), reading(-9_000, _id="old date")]
    store.append(table(spark, f"_id string, {schemas.READING}", date_rows))
    iso_timestamps = {
        "text": "2024-01-29T20:00:00-05:00",
        "old text": "2024-01-29T20:00:00Z",
    }
    string_rows = [
        reading(_id=object_id, timestamp=timestamp, uv=3)
        for object_id, timestamp in iso_timestamps.items()
    ]
    schema = schemas.READING.replace("timestamp timestamp", "timestamp string")
    store.append(table(spark, f"_id string, uv int, {schema}", string_rows))
    assert collect_rows(load_history(spark, store, "24h", now=NOW)) == [
        ("text", at(-660), *CALM_READING.values(), '{"uv": 3}'),
        ("date", at(0), *CALM_READING.values(), None),
    ]
