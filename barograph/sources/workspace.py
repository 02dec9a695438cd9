"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from barograph.sources import filesystem

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is not None:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return _local_folder()


def job_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return the path for a job's stores and checkpoints: ``output_dir`` or a new shared path."""
    if output_dir is not None:
        return output_dir.rstrip("/")
    return f"{shared_folder(spark)}/barograph-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to Parquet, truncating lineage in a way that survives executor loss.

    Unlike a checkpoint, the table is compressed and gives the planner accurate size statistics.
    The files are not cleaned up, because the returned DataFrame reads from them. Use ``Scratch``
    for intermediate tables.
    """
    spark = rows.sparkSession
    return _materialize(spark, rows, job_folder(spark))


class Scratch:
    """Intermediate tables that are deleted on release or when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._tables.values())

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to a temporary table that exists until released."""
        table_dir = job_folder(self._spark)
        filesystem.create_folder(self._spark, table_dir)
        self._tables[table_dir] = _materialize(self._spark, rows, f"{table_dir}/rows")
        return self._tables[table_dir]

    def release(self, *dfs: DataFrame) -> None:
        """Delete tables returned by ``materialize``. Other DataFrames are ignored."""
        for table_dir, tracked_df in list(self._tables.items()):
            if any(tracked_df is df for df in dfs):
                filesystem.remove_owned_folders(self._spark, [table_dir])
                del self._tables[table_dir]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _materialize(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="barograph-")
