"""Stores that jobs read from and append to: Parquet directories and MongoDB collections."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from barograph.functions.times import utc_date
from barograph.sources import filesystem

DATE_COLUMN = "event_date"

_BATCH_COLUMN = "batch_id"
_ATTEMPT_COLUMN = "batch_attempt"


def collect_partition_dates(df: DataFrame, time_column: str) -> set[str]:
    """Collect the distinct UTC dates of ``time_column``, formatted as date partition values."""
    dates_df = df.select(utc_date(time_column).alias(DATE_COLUMN)).distinct()
    return {
        row[0] for row in dates_df.select(col(DATE_COLUMN).cast("string")).collect()
    }


def is_on_or_after(partition_date: str, start_date: date) -> bool:
    """Check a partition date against ``start_date``. Years over four digits have a ``+`` prefix."""
    return (
        partition_date >= start_date.isoformat()
        if partition_date[:1].isdigit()
        else partition_date.startswith("+")
    )


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(0).select(*null_columns).limit(0)


def batch_label(spark: SparkSession, batch_id: int) -> str:
    """Return a micro-batch label that is stable across retries and distinct between queries."""
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
    return f"{query_id[:8]}_{batch_id}"


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips those over a week old."""
    return spark.readStream.option("maxFileAge", "1000000d")


@dataclass(frozen=True)
class ParquetStore:
    """A Parquet dataset on any file system that Spark supports, such as HDFS or S3.

    With ``dated_by``, data is partitioned by the UTC date of that column and read back with an
    ``event_date`` column, enabling partition pruning for range queries. If ``schema`` is omitted,
    it is inferred from the files. Set ``in_time_ranges`` if the input is already range-partitioned
    by the ``dated_by`` column, to avoid another shuffle on append.
    """

    path: str
    schema: str | None = None
    dated_by: str | None = None
    in_time_ranges: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the store. If it is a streaming sink, only committed batches are visible."""
        schema = self.schema
        if schema and self.dated_by:
            schema += f", {DATE_COLUMN} date"
        return spark.read.load(self.path, format="parquet", schema=schema).drop(
            _BATCH_COLUMN, _ATTEMPT_COLUMN
        )

    def read_since(self, spark: SparkSession, start: datetime) -> DataFrame:
        """Return all rows, relying on predicate pushdown of the caller's filter on ``start``."""
        return self.read(spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream files as they arrive in a store without date partitions. Requires ``schema``."""
        reader = file_stream_reader(spark).schema(self.schema)
        return reader.parquet(filesystem.to_stream_path(spark, self.path))

    def append(self, df: DataFrame) -> None:
        """Append rows to the store."""
        if self.dated_by is None:
            writer = df.write
        elif self.in_time_ranges:
            writer = self._with_date(df).write.partitionBy(DATE_COLUMN)
        else:
            # Rebalance so a small date partition gets one file and a skewed one is split into many.
            rebalanced_df = self._with_date(df).hint("rebalance", DATE_COLUMN)
            writer = rebalanced_df.write.partitionBy(DATE_COLUMN)
        writer.mode("append").parquet(self.path)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. A retry writes only rows that earlier attempts missed.

        Each attempt has its own directory, so a failed attempt cannot leak files into the next.
        """
        spark = df.sparkSession
        batch_dir = f"{self.path}/{_BATCH_COLUMN}={batch_id}"
        attempts = filesystem.children(spark, batch_dir)
        if attempts:
            df = df.exceptAll(
                spark.read.schema(df.schema).parquet(batch_dir)[df.columns]
            )
        ParquetStore(
            f"{batch_dir}/{_ATTEMPT_COLUMN}={len(attempts)}", dated_by=self.dated_by
        ).append(df)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once."""
        if self.dated_by is None:
            writer = df.writeStream
        else:
            writer = self._with_date(df).writeStream.partitionBy(DATE_COLUMN)
        return writer.format("parquet").option("path", self.path).outputMode("append")

    def _with_date(self, df: DataFrame) -> DataFrame:
        return df.withColumn(DATE_COLUMN, utc_date(self.dated_by))


@dataclass(frozen=True)
class MongoStore:
    """A MongoDB collection with at-least-once appends. Requires the MongoDB Spark connector."""

    uri: str = field(repr=False)
    database: str
    collection: str
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connector_options(self) -> dict[str, str]:
        """Return the connector options for this collection."""
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the collection."""
        return spark.read.load(
            format="mongodb", schema=self.schema, **self.connector_options()
        )

    def read_since(self, spark: SparkSession, start: datetime) -> DataFrame:
        """Read documents from ``start`` onward. The result may also include earlier ones."""
        return self.read(spark)

    def append(self, df: DataFrame) -> None:
        """Append rows as documents."""
        df.write.save(format="mongodb", mode="append", **self.connector_options())

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch tagged with its batch ID, so readers can detect retries."""
        self.append(df.withColumn(_BATCH_COLUMN, lit(batch_id)))

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row as a document."""
        writer = df.writeStream.format("mongodb").options(**self.connector_options())
        return writer.outputMode("append")


Store = ParquetStore | MongoStore
