"""Shared feature engineering and training helpers for the Spark ML models."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, coalesce, lit, monotonically_increasing_id

# Spark ML caches each partition as one block, which a task reads in full on every iteration.
_EXAMPLES_PER_TASK = 500_000


def feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble an ML vector. Nulls are imputed as 0, so features should be centered on zero."""
    return array_to_vector(
        array(*(coalesce(feature, lit(0.0)) for feature in features))
    )


def preceding_hours(hours: int) -> WindowSpec:
    """Return a per-city window over the previous ``hours``, excluding the current hour.

    Expects one row per city and ``hour``.
    """
    return Window.partitionBy("location").orderBy("hour").rangeBetween(-hours, -1)


def fit(
    estimator: Estimator, examples: DataFrame, single_pass: bool = False
) -> Model | None:
    """Fit a model on ``features`` and ``label``, or return ``None`` if there are no examples.

    All examples are used. They are first repartitioned to bound the partition size, unless
    ``single_pass`` indicates that the estimator reads them once and does not cache them.
    """
    num_partitions = math.ceil(examples.count() / _EXAMPLES_PER_TASK)
    if num_partitions == 0:
        return None
    return estimator.fit(
        examples
        if single_pass or num_partitions == 1
        else _repartition_evenly(examples, num_partitions)
    )


def _repartition_evenly(examples: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition evenly despite duplicates, and sort so that seeded sampling is reproducible."""
    indexed = examples.withColumn("_position", monotonically_increasing_id())
    repartitioned = indexed.repartition(
        num_partitions, "_position"
    ).sortWithinPartitions("_position")
    return repartitioned.drop("_position")
