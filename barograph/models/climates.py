"""Cluster cities by climate profile."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, stddev_pop, struct

from barograph.functions.numbers import is_finite
from barograph.models.training import feature_vector
from barograph.operators.projection import drop_missing_locations
from barograph.schemas import METRICS
from barograph.sources.workspace import materialize

_MEAN_COLUMNS = dict(
    zip(("avg_temp", "avg_humidity", "avg_pressure", "avg_wind"), METRICS, strict=True)
)
# A standard deviation below this threshold is treated as floating-point noise.
_MIN_STDDEV = 1e-9


def build_climate_profiles(readings: DataFrame, min_readings: int = 24) -> DataFrame:
    """Return the four metric means for each city with at least ``min_readings`` complete rows."""
    return (
        drop_missing_locations(readings)
        .filter(is_finite(*METRICS))
        .groupBy("location")
        .agg(
            count("*").alias("readings"),
            *(avg(metric).alias(name) for name, metric in _MEAN_COLUMNS.items()),
        )
        .filter(col("readings") >= min_readings)
        .drop("readings")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add ``cluster`` by running k-means on the standardized profiles, weighting cities equally.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is used.
    """
    profiles = materialize(profiles)
    feature_stats = profiles.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _MEAN_COLUMNS)
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_MEAN_COLUMNS, feature_stats, strict=True)
        if stddev is not None and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles.withColumn("cluster", lit(0))

    features_df = profiles.withColumn("features", feature_vector(scaled_features))
    models = (
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster").fit(features_df)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
