"""Versioned Parquet tables that support concurrent reads during updates.

Overwriting a directory in place loses data if the job fails mid-write. Instead, each version is
written to a new numbered directory and becomes visible only once Spark writes ``_SUCCESS``.
"""

import re
from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from barograph.sources import filesystem
from barograph.sources.stores import (
    DATE_COLUMN,
    ParquetStore,
    collect_partition_dates,
    empty_table,
    is_on_or_after,
)

_VERSION_NAME = re.compile(r"v(\d{10})-(all|dates)(?:-batch(\d+))?")


class _Version(NamedTuple):
    path: str
    number: int
    holds_all: bool
    batch_id: int | None


class VersionedTable:
    """A single-writer table with atomic commits.

    With ``dated_by``, it is partitioned by the UTC date of that column, and a commit may overwrite
    individual partitions. Outdated versions written by this run are deleted; those from earlier
    runs are only reported, by :meth:`outdated_versions`.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, dated_by: str | None = None
    ) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = StructType.fromDDL(schema)
        self._dated_by = dated_by

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if nothing has been committed."""
        return self._read_parts(lambda _: True)

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """Read only the current partitions whose dates appear in ``df``."""
        partition_dates = collect_partition_dates(df, self._dated_by)
        return self._read_parts(lambda day: day in partition_dates)

    def read_since(self, start_date: date) -> DataFrame:
        """Read the current snapshot, pruning partitions before ``start_date``."""
        return self._read_parts(lambda day: not day or is_on_or_after(day, start_date))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._chain())

    def replace(
        self, df: DataFrame, batch_id: int | None = None, in_time_ranges: bool = False
    ) -> None:
        """Overwrite the whole table with ``df``. See ``ParquetStore`` for ``in_time_ranges``."""
        self._commit(df, "all", batch_id, in_time_ranges)

    def replace_dates(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite only the date partitions present in ``df`` (dynamic partition overwrite)."""
        if self._dated_by is None:
            raise ValueError("the table is not split by date")
        self._commit(df, "dates", batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, to detect Spark retries."""
        for version in self._versions():
            if version.batch_id is not None and self._is_complete(version):
                return version.batch_id >= batch_id
        return False

    def outdated_versions(self) -> list[str]:
        """List the version directories that readers no longer need, including uncommitted ones."""
        active_paths = self._needed_versions()
        return [
            version.path
            for version in self._versions()
            if version.path not in active_paths
        ]

    def release_outdated(self) -> None:
        """Delete this run's outdated versions immediately, without waiting for active readers."""
        filesystem.remove_owned_folders(self._spark, self.outdated_versions())

    def _read_parts(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        partition_paths = [
            f"{version_path}/{partition}"
            for partition, version_path in self._current_parts().items()
            if partition_filter(partition.removeprefix(f"{DATE_COLUMN}="))
        ]
        if not partition_paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*partition_paths)

    def _commit(
        self,
        df: DataFrame,
        overwrite_scope: str,
        batch_id: int | None,
        in_time_ranges: bool = False,
    ) -> None:
        outdated_paths = self.outdated_versions()
        next_version = (
            max((version.number for version in self._versions()), default=0) + 1
        )
        batch_suffix = "" if batch_id is None else f"-batch{batch_id}"
        path = f"{self._path}/v{next_version:010d}-{overwrite_scope}{batch_suffix}"
        filesystem.create_folder(self._spark, path)
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        ParquetStore(
            path, dated_by=self._dated_by, in_time_ranges=in_time_ranges
        ).append(typed_df)
        if not filesystem.exists(self._spark, f"{path}/_SUCCESS"):
            raise RuntimeError(
                "versioned tables need the output committer's _SUCCESS marker"
            )
        filesystem.remove_owned_folders(self._spark, outdated_paths)

    def _versions(self) -> list[_Version]:
        """List all versions, newest first."""
        names = reversed(filesystem.children(self._spark, self._path))
        return [
            _Version(
                f"{self._path}/{match[0]}",
                int(match[1]),
                match[2] == "all",
                None if match[3] is None else int(match[3]),
            )
            for match in map(_VERSION_NAME.fullmatch, names)
            if match
        ]

    def _is_complete(self, version: _Version) -> bool:
        return filesystem.exists(self._spark, f"{version.path}/_SUCCESS")

    def _chain(self) -> list[_Version]:
        """List the committed versions back to the latest full snapshot, newest first."""
        chain = []
        for version in filter(self._is_complete, self._versions()):
            chain.append(version)
            if version.holds_all:
                break
        return chain

    def _current_parts(self) -> dict[str, str]:
        """Map each partition to its latest version's path. An unpartitioned table has one entry."""
        partition_versions: dict[str, str] = {}
        for version in self._chain():
            names = (
                filesystem.children(self._spark, version.path)
                if self._dated_by
                else [""]
            )
            for name in names:
                if not name.startswith(("_", ".")):
                    partition_versions.setdefault(name, version.path)
        return partition_versions

    def _needed_versions(self) -> set[str]:
        """Return version paths with current data, plus the chain's endpoints, needed even if empty."""
        chain = self._chain()
        endpoint_paths = {version.path for version in chain[:1] + chain[-1:]}
        return endpoint_paths | set(self._current_parts().values())
