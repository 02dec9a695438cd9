"""Message topics backed by Kafka or by files.

Every topic returns the ``schemas.MESSAGE`` columns, so jobs are independent of the backend.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, shiftleft, xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from barograph import schemas
from barograph.sources import filesystem
from barograph.sources.stores import batch_label, file_stream_reader

KAFKA_FORMAT = "kafka"
START_POSITIONS = ("earliest", "latest")

# A topic partition with more unread records than this is split across multiple tasks.
_KAFKA_RECORDS_PER_TASK = 500_000


@dataclass(frozen=True)
class Subscription:
    """Settings for consuming a topic.

    ``start`` applies to the first run only; later runs resume from checkpoints in ``progress_dir``.
    ``every`` is the trigger interval: if set, the job runs until stopped; otherwise it exits after
    processing the available data. ``max_per_batch`` limits messages for Kafka and files for
    file-based topics; the remainder is deferred to later batches.
    """

    progress_dir: str
    start: str = "earliest"
    every: timedelta | None = None
    max_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.start not in START_POSITIONS:
            raise ValueError(
                f"start must be one of {START_POSITIONS}, not {self.start!r}"
            )


class Topic(ABC):
    """A log of messages."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        """Stream messages as they arrive. Messages that expire unread do not fail the query."""

    def skipping_stream(self, spark: SparkSession) -> DataFrame | None:
        """Return an empty stream that advances a query's checkpoint to the latest message, or
        None if the topic natively supports starting there."""
        return None


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(
        self, subscription: Subscription | None = None
    ) -> dict[str, str]:
        """Return connector options for streaming, or for a batch read without a subscription."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": subscription.start if subscription else "earliest",
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(_KAFKA_RECORDS_PER_TASK),
        }
        if subscription and subscription.max_per_batch:
            options["maxOffsetsPerTrigger"] = str(subscription.max_per_batch)
        return {**options, **self.options}

    def writer_options(self) -> dict[str, str]:
        """Return connector options for publishing, with ``acks=all`` by default."""
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        }
        return {**connection_options, "kafka.acks": "all", **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format=KAFKA_FORMAT, **self.reader_options())
        )

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        records_df = spark.readStream.load(
            format=KAFKA_FORMAT, **self.reader_options(subscription)
        )
        return from_kafka_records(records_df)

    def publish(self, messages_df: DataFrame) -> None:
        """Publish each ``value`` without a key, blocking until the brokers acknowledge them all."""
        writer = messages_df.select("value").write.format(KAFKA_FORMAT).mode("append")
        writer.options(**self.writer_options()).save()

    def publish_batch(self, messages_df: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch with at-least-once delivery: a retry publishes it again."""
        self.publish(messages_df)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, with IDs that increase with the offset."""
    partition = col("partition").cast("long")
    return records_df.select(
        (shiftleft("offset", 16) + partition).alias("message_id"),
        partition.alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("received_at"),
        "value",
    )


@dataclass(frozen=True)
class _FolderTopic(Topic):
    path: str

    @abstractmethod
    def _scan(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        """Read the messages under ``path``."""

    def read(self, spark: SparkSession) -> DataFrame:
        return self._scan(spark.read, self.path)

    def stream(self, spark: SparkSession, subscription: Subscription) -> DataFrame:
        reader = file_stream_reader(spark).option("ignoreMissingFiles", "true")
        if subscription.max_per_batch:
            reader = reader.option("maxFilesPerTrigger", subscription.max_per_batch)
        return self._scan(reader, filesystem.to_stream_path(spark, self.path))

    def skipping_stream(self, spark: SparkSession) -> DataFrame:
        # File metadata filters are pushed down to the file listing, so no file is opened.
        messages_df = self._scan(
            file_stream_reader(spark), filesystem.to_stream_path(spark, self.path)
        )
        return messages_df.filter(col("_metadata.file_size") < 0)


class LandedTopic(_FolderTopic):
    """A Parquet copy of a topic, with each message's partition, offset and broker timestamp."""

    def _scan(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        schema = StructType.fromDDL(schemas.MESSAGE)
        return reader.schema(schema).parquet(path).select(*schema.names)

    def land(self, messages_df: DataFrame) -> None:
        """Append messages that already have a partition, offset and broker timestamp."""
        messages_df.write.mode("append").parquet(self.path)


class JsonLinesTopic(_FolderTopic):
    """A directory of text files with one message per line, read recursively.

    Lines have no partition or offset. The file modification time serves as the broker timestamp,
    and a hash of the line as the ID, which is only a tiebreaker between distinct messages.
    """

    def _scan(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        return reader.text(path, recursiveFileLookup=True).select(
            xxhash64("value").alias("message_id"),
            lit(None).cast("long").alias("topic_partition"),
            lit(None).cast("long").alias("topic_offset"),
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").cast("binary").alias("value"),
        )

    def publish(self, messages_df: DataFrame) -> None:
        """Write each ``value`` as a line, blocking until all files are committed."""
        messages_df.select(col("value").cast("string")).write.mode("append").text(
            self.path
        )

    def publish_batch(self, messages_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own directory. Retrying a committed batch is a no-op."""
        spark = messages_df.sparkSession
        lines_df = messages_df.select(col("value").cast("string"))
        dir_name = f"batch-{batch_label(spark, batch_id)}"
        filesystem.write_once(spark, self.path, dir_name, lines_df.write.text)


WritableTopic = KafkaTopic | JsonLinesTopic
