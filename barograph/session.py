"""SparkSession factory with the recommended settings for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, and any value set by the cluster takes precedence.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions from high-volume cities, even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, microsecond columns have min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Window state grows with the number of cities and the backlog, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    name: str = "barograph", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
