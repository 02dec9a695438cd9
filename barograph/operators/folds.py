"""Aggregates with mergeable partial results, so that a series can be aggregated in chunks."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    first,
    greatest,
    least,
    struct,
    var_pop,
    when,
)


class Fold(Protocol):
    """A mergeable aggregate that ignores nulls and returns null if there are no values."""

    def of_values(self, value: Column, frame: WindowSpec | None = None) -> Column:
        """Aggregate values over a group or a window frame."""

    def of_parts(self, partial: Column, frame: WindowSpec) -> Column:
        """Merge all partial results in a window frame."""

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two partial results."""


def _over(aggregate: Column, frame: WindowSpec | None) -> Column:
    return aggregate if frame is None else aggregate.over(frame)


@dataclass(frozen=True)
class _SelfMergingFold:
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def of_values(self, value: Column, frame: WindowSpec | None = None) -> Column:
        return _over(self.aggregate(value), frame)

    def of_parts(self, partial: Column, frame: WindowSpec) -> Column:
        return self.of_values(partial, frame)


class _MomentsFold:
    """An aggregate of ``count``, ``mean`` and ``squares`` (the sum of squared deviations, M2).

    Partial results are merged with the parallel variance formula of Chan, Golub and LeVeque. A
    naive sum of squares would suffer catastrophic cancellation on a nearly constant series.
    """

    def of_values(self, value: Column, frame: WindowSpec | None = None) -> Column:
        count, mean, variance = (
            _over(f(value), frame) for f in (F.count, avg, var_pop)
        )
        return self._record(count, mean, variance * count)

    def of_parts(self, partial: Column, frame: WindowSpec) -> Column:
        cumulative_window = frame.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ref_mean = first(partial["mean"], ignorenulls=True).over(cumulative_window)
        delta = partial["mean"] - ref_mean
        count = F.sum(partial["count"]).over(frame)
        mean_delta = F.sum(partial["count"] * delta).over(frame) / count
        shifted_m2 = F.sum(partial["squares"] + partial["count"] * delta * delta).over(
            frame
        )
        return self._record(
            count, ref_mean + mean_delta, shifted_m2 - count * mean_delta * mean_delta
        )

    def merge(self, left: Column, right: Column) -> Column:
        count = left["count"] + right["count"]
        mean = (left["mean"] * left["count"] + right["mean"] * right["count"]) / count
        correction = (
            F.pow(right["mean"] - left["mean"], 2)
            * left["count"]
            * right["count"]
            / count
        )
        m2 = left["squares"] + right["squares"] + correction
        merged = struct(count.alias("count"), mean.alias("mean"), m2.alias("squares"))
        return when(left.isNull(), right).when(right.isNull(), left).otherwise(merged)

    @staticmethod
    def _record(count: Column, mean: Column, m2: Column) -> Column:
        moments = struct(count.alias("count"), mean.alias("mean"), m2.alias("squares"))
        return when(count > 0, moments)


SUM: Fold = _SelfMergingFold(
    F.sum, lambda left, right: coalesce(left + right, left, right)
)
MIN: Fold = _SelfMergingFold(F.min, least)
MAX: Fold = _SelfMergingFold(F.max, greatest)
MOMENTS: Fold = _MomentsFold()
