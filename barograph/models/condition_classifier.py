"""Predict the weather class from the four metrics for readings with a missing condition."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, when

from barograph.functions.conditions import (
    OTHER_WEATHER,
    WEATHER_CLASSES,
    condition_class,
)
from barograph.functions.numbers import is_finite
from barograph.models.training import feature_vector, fit
from barograph.schemas import METRICS

_CLASS_NAMES = [weather.name for weather in (*WEATHER_CLASSES, OTHER_WEATHER)]


def prepare_classifier_input(readings: DataFrame) -> DataFrame:
    """Keep readings with four finite metrics and add ``actual_class`` (null if no condition)."""
    actual_class = when(col("condition") != "", condition_class("condition"))
    return readings.filter(is_finite(*METRICS)).withColumn("actual_class", actual_class)


def train_classifier(readings: DataFrame) -> DecisionTreeClassificationModel | None:
    """Train a decision tree on the labeled rows from :func:`prepare_classifier_input`.

    A tree is a good fit because conditions depend on metric thresholds (rain at high humidity,
    storms at low pressure and high wind).
    """
    label_index = array_position(lit(_CLASS_NAMES), col("actual_class")) - 1
    # Declaring the classes saves Spark ML a pass over the data to count them.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": _CLASS_NAMES}}
    training_df = readings.filter(col("actual_class").isNotNull()).select(
        feature_vector(METRICS).alias("features"),
        label_index.cast("double").alias("label", metadata=label_metadata),
    )
    estimator = DecisionTreeClassifier(
        maxDepth=7, maxBins=64, minInstancesPerNode=5, seed=1
    )
    return fit(estimator, training_df)


def with_predicted_class(
    readings: DataFrame, model: DecisionTreeClassificationModel | None
) -> DataFrame:
    """Add ``predicted_class`` to the output of :func:`prepare_classifier_input`.

    The prediction defaults to ``other`` when ``model`` is None.
    """
    if model is None:
        return readings.withColumn("predicted_class", lit(OTHER_WEATHER.name))
    predictions = model.transform(
        readings.withColumn("features", feature_vector(METRICS))
    )
    class_name = get(lit(_CLASS_NAMES), col("prediction").cast("int"))
    return predictions.select(*readings.columns, class_name.alias("predicted_class"))
