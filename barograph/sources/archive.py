"""A date-partitioned archive that supports streaming appends and maintenance rewrites.

Each partition holds numbered parts, ``event_date=2024-01-30/part=<serial>-<revision>-<batch>``.
An appended part has revision 0 and adds to earlier parts. A rewritten part reuses the serial of the
last part it covers and supersedes all parts up to that one. Parts are committed by a ``_SUCCESS``
marker, so updates are atomic per partition and appends can run concurrently with a rewrite.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from barograph import schemas
from barograph.functions.times import utc_date
from barograph.sources import filesystem
from barograph.sources.stores import (
    DATE_COLUMN,
    batch_label,
    empty_table,
    is_on_or_after,
)

_DATE_PREFIX = f"{DATE_COLUMN}="
_PART_NAME = re.compile(r"part=(\d{10})-(\d{4,})-(\w*)")


class Part(NamedTuple):
    """A data directory in a date partition. ``batch`` labels the last micro-batch it includes."""

    folder: str
    serial: int = 0
    revision: int = 0
    batch: str = ""

    @property
    def path(self) -> str:
        return f"{self.folder}/part={self.serial:010d}-{self.revision:04d}-{self.batch}"


Snapshot = Mapping[str, Sequence[Part]]


@dataclass(frozen=True)
class Archive:
    """A store partitioned by UTC date of ``timestamp``; one appender and one rewriter at a time."""

    path: str
    schema: str = schemas.ARCHIVED_READING

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the path contains an archive. False for empty paths and plain Parquet."""
        return any(self._parts(spark, day) for day in self._dates(spark))

    def snapshot(
        self, spark: SparkSession, dates: Iterable[str] | None = None
    ) -> Snapshot:
        """Return each partition's active parts, newest first, listing only ``dates`` if given."""
        target_dates = self._dates(spark) if dates is None else dates
        return {
            day: parts
            for day in target_dates
            if (parts := list(self._current(spark, day)))
        }

    def read(self, spark: SparkSession, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot (the full archive by default), including the ``event_date`` column."""
        return self._stored_rows(
            spark, self.snapshot(spark) if snapshot is None else snapshot
        )

    def read_since(self, spark: SparkSession, start: datetime) -> DataFrame:
        """Read the archive, pruning partitions before the date of ``start``."""
        dates = (day for day in self._dates(spark) if is_on_or_after(day, start.date()))
        return self.read(spark, self.snapshot(spark, dates))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows within the date partitions and timestamp range of ``df``."""
        spark = df.sparkSession
        micros = unix_micros("timestamp")
        day = utc_date("timestamp").cast("string")
        dates, min_ts, max_ts = df.agg(
            collect_set(day), F.min(micros), F.max(micros)
        ).first()
        bounds = (
            timestamp_micros(lit(bound).cast("long")) for bound in (min_ts, max_ts)
        )
        stored_df = self.read(spark, self.snapshot(spark, dates))
        return stored_df.filter(col("timestamp").between(*bounds))

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows, skipping partitions whose last append had the same non-empty ``label``."""
        spark = df.sparkSession
        with self._staged(df) as (staging_dir, dates):
            for day in dates:
                latest_part = next(self._current(spark, day), None)
                if label and latest_part and latest_part.batch == label:
                    continue
                if not filesystem.exists(spark, self._folder(day)):
                    filesystem.create_folder(spark, self._folder(day))
                serial = (
                    max((part.serial for part in self._parts(spark, day)), default=0)
                    + 1
                )
                part = Part(self._folder(day), serial, batch=label)
                filesystem.put_in_place(
                    spark, staging_dir, _DATE_PREFIX + day, part.path
                )
                filesystem.mark(spark, f"{part.path}/_SUCCESS")

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. A retry adds only the partitions not yet committed."""
        self.append(df, batch_label(df.sparkSession, batch_id))

    def replace(self, snapshot: Snapshot, df: DataFrame) -> None:
        """Replace a snapshot's parts with ``df``. Partitions with no rows in ``df`` are emptied."""
        spark = df.sparkSession
        with self._staged(df) as (staging_dir, dates):
            if not snapshot.keys() >= set(dates):
                raise ValueError(
                    "some rows fall on dates that the snapshot does not cover"
                )
            for day, (latest_part, *_) in snapshot.items():
                revision = max(part.revision for part in self._parts(spark, day)) + 1
                part = latest_part._replace(revision=revision)
                if day in dates:
                    filesystem.put_in_place(
                        spark, staging_dir, _DATE_PREFIX + day, part.path
                    )
                else:
                    filesystem.create_folder(spark, part.path)
                filesystem.mark(spark, f"{part.path}/_SUCCESS")

    def merge_parts(self, spark: SparkSession) -> None:
        """Compact each multi-part partition into a single part without changing its rows."""
        fragmented = {
            day: parts for day, parts in self.snapshot(spark).items() if len(parts) > 1
        }
        self.replace(fragmented, self._stored_rows(spark, fragmented))

    def outdated_parts(self, spark: SparkSession) -> list[str]:
        """Return the paths of parts superseded by a rewrite, which new readers no longer open."""
        return [
            part.path
            for day, active_parts in self.snapshot(spark).items()
            for part in self._parts(spark, day)
            if part < active_parts[-1]
        ]

    def release_outdated(self, spark: SparkSession) -> None:
        """Delete superseded parts and empty partitions written by this run, even if being read."""
        filesystem.remove_owned_folders(spark, self.outdated_parts(spark))
        for day, (latest_part, *_) in self.snapshot(spark).items():
            is_only_part = self._parts(spark, day) == [latest_part]
            if is_only_part and filesystem.children(spark, latest_part.path) == [
                "_SUCCESS"
            ]:
                filesystem.remove_owned_folders(spark, [latest_part.path])
                if not filesystem.children(spark, latest_part.folder):
                    filesystem.remove_owned_folders(
                        spark, [latest_part.folder], with_content=False
                    )

    def _stored_rows(self, spark: SparkSession, snapshot: Snapshot) -> DataFrame:
        schema = f"{self.schema}, {DATE_COLUMN} date"
        if not snapshot:
            return empty_table(spark, schema)
        part_paths = [part.path for parts in snapshot.values() for part in parts]
        reader = spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*part_paths).drop("part")

    def _time(self) -> Column:
        return col("timestamp")

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[str, list[str]]]:
        """Stage rows by date. Rebalancing gives small partitions one file and splits large ones."""
        spark, event_time = df.sparkSession, self._time()
        columns = StructType.fromDDL(self.schema).names
        dated_df = df.select(*columns, utc_date(event_time).alias(DATE_COLUMN))
        sorted_df = dated_df.hint("rebalance", DATE_COLUMN).sortWithinPartitions(
            DATE_COLUMN, event_time
        )
        with filesystem.staging_folder(spark, self.path) as staging_dir:
            sorted_df.write.mode("append").partitionBy(DATE_COLUMN).parquet(staging_dir)
            yield staging_dir, Archive(staging_dir)._dates(spark)

    def _folder(self, day: str) -> str:
        return f"{self.path}/{_DATE_PREFIX}{day}"

    def _dates(self, spark: SparkSession) -> list[str]:
        names = filesystem.children(spark, self.path)
        return [
            name.removeprefix(_DATE_PREFIX)
            for name in names
            if name.startswith(_DATE_PREFIX)
        ]

    def _parts(self, spark: SparkSession, day: str) -> list[Part]:
        """List all parts in a date partition, including uncommitted ones, newest first."""
        date_dir = self._folder(day)
        matches = filter(
            None, map(_PART_NAME.fullmatch, filesystem.children(spark, date_dir))
        )
        parts = (
            Part(date_dir, int(match[1]), int(match[2]), match[3]) for match in matches
        )
        return sorted(parts, reverse=True)

    def _current(self, spark: SparkSession, day: str) -> Iterator[Part]:
        for part in self._parts(spark, day):
            if filesystem.exists(spark, f"{part.path}/_SUCCESS"):
                yield part
                if part.revision:
                    return
