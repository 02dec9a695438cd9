"""Resolve command-line addresses (URIs or paths) to topics and stores."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from barograph import schemas
from barograph.sources.archive import Archive
from barograph.sources.documents import DocumentFolder, MongoDocuments
from barograph.sources.stores import MongoStore, ParquetStore, Store
from barograph.sources.topics import JsonLinesTopic, KafkaTopic, LandedTopic, Topic
from barograph.sources.versioned import VersionedTable

HistoryStore = Archive | Store | VersionedTable


def topic_at(address: str) -> Topic:
    """Resolve an address to a topic.

    ``kafka://host:9092,host:9092/name?option=value`` is a Kafka topic. A path ending in
    ``.parquet`` is a topic landed as Parquet. Any other path is a JSON Lines directory.
    """
    uri = urlsplit(address)
    if uri.scheme == "kafka":
        topic_name = uri.path.strip("/")
        if not (uri.netloc and topic_name):
            raise ValueError("a Kafka address looks like kafka://host:9092/topic")
        return KafkaTopic(uri.netloc, topic_name, dict(parse_qsl(uri.query)))
    is_parquet = address.rstrip("/").endswith(".parquet")
    return LandedTopic(address) if is_parquet else JsonLinesTopic(address)


def open_store(
    address: str, schema: str | None = None, dated_by: str | None = None
) -> Store:
    """Resolve an address to a store.

    ``mongodb://host/database.collection?option=value`` is a MongoDB collection; the
    ``mongodb+srv`` scheme is also supported. Anything else is a Parquet path.
    """
    uri = urlsplit(address)
    if uri.scheme not in ("mongodb", "mongodb+srv"):
        return ParquetStore(address, schema, dated_by)
    database, _, collection = uri.path.strip("/").partition(".")
    if not (database and collection):
        raise ValueError(
            "a MongoDB address looks like mongodb://host/database.collection"
        )
    return MongoStore(uri._replace(path="/").geturl(), database, collection, schema)


def open_archive(address: str) -> Archive | MongoDocuments:
    """Resolve an address to a readings archive: a MongoDB collection, a directory of schemaless
    documents if the path ends in ``.documents``, or otherwise a typed archive."""
    store = open_store(address)
    if isinstance(store, MongoStore):
        return MongoDocuments(store.uri, store.database, store.collection)
    path = address.rstrip("/")
    return DocumentFolder(path) if path.endswith(".documents") else Archive(path)


def open_history_store(spark: SparkSession, address: str) -> HistoryStore:
    """Detect the type of readings store at an address and open it with the matching schema: an
    archive, a migrated history table, a document export, or plain typed Parquet."""
    archive = open_archive(address)
    if isinstance(archive, MongoDocuments) or archive.exists(spark):
        return archive
    migrated_table = VersionedTable(
        spark, address, schemas.TYPED_DOCUMENT, dated_by="timestamp"
    )
    if migrated_table.exists():
        return migrated_table
    is_export = "native_time" in ParquetStore(address).read(spark).columns
    return ParquetStore(address, schemas.DOCUMENT if is_export else None)
