"""Check fitted models against reference computations and trained models on a holdout period."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from barograph.functions.times import timestamp_literal
from barograph.models import climates, condition_classifier, outliers, training
from barograph.models.baselines import fit_baselines
from barograph.plans.learning import jobs
from barograph.plans.timeline import HOLDOUT_START
from barograph.schemas import METRICS
from barograph.sources.tables import Tables
from tests.builders import reading, readings
from tests.comparison import assert_same_rows, run_reference_sql, collect_rows


def clip(values):
    """Return (count, passes, mean, stddev) after up to ten passes of 3-sigma clipping."""
    values, passes = np.array(values), 0
    while passes < 10 and values.min() < values.max():
        inlier_mask = np.abs(values - values.mean()) <= 3 * values.std(ddof=1)
        if inlier_mask.all():
            break
        values, passes = values[inlier_mask], passes + 1
    return len(values), passes, values.mean(), values.std(ddof=1)


def test_baselines_match_reference_sigma_clipping(spark, data_dir):
    sql = """
        SELECT location, metric, list(value) FROM archive_values GROUP BY ALL HAVING count(*) >= 10
    """
    expected = [
        (*group, len(values), *clip(values))
        for *group, values in run_reference_sql(data_dir, sql)
    ]
    assert_same_rows(jobs.clipped_baselines(spark, data_dir), expected)


def test_clipping_stops_after_ten_passes_and_handles_extreme_values(spark):
    groups = {
        "ladder": [1.0, 2.0] * 20 + [100.0**power for power in range(1, 14)],
        "constant": [0.1] * 30 + [1e100],
    }
    rows = [
        reading(location=name, wind_kph=v)
        for name, values in groups.items()
        for v in values
    ]
    baselines_df = fit_baselines(
        readings(spark, *rows, reading(location="ladder", wind_kph=np.inf))
    )
    assert clip(groups["ladder"])[1] == 10
    assert_same_rows(
        baselines_df.where("metric = 'wind_kph'").drop("metric"),
        [(name, len(values), *clip(values)) for name, values in groups.items()],
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    archive_pdf = pd.read_parquet(f"{data_dir}/readings.parquet").dropna(
        subset=list(METRICS)
    )
    expected = []
    for _, city_pdf in archive_pdf.groupby("location"):
        if len(city_pdf) >= 30:
            deviations = (
                city_pdf[list(METRICS)] - city_pdf[list(METRICS)].mean()
            ).to_numpy()
            scores = (
                deviations @ np.linalg.inv(np.cov(deviations.T)) * deviations
            ).sum(axis=1)
            expected += zip(city_pdf.reading_id.tolist(), scores.tolist(), strict=True)
    scored_df = jobs.multivariate_anomaly_scores(spark, data_dir)
    assert_same_rows(scored_df.select("reading_id", "score"), expected)


def test_constant_or_collinear_metrics_yield_null_scores(spark):
    rows = []
    for values in np.random.default_rng(0).normal(size=(40, 4)).tolist():
        metrics = dict(zip(METRICS, values, strict=True))
        rows.append(reading(location="varied", **metrics))
        rows.append(reading(location="constant", **{**metrics, "wind_kph": 0.1}))
        rows.append(
            reading(location="dependent", **{**metrics, "humidity": 3 * values[0] + 1})
        )
    archive_df = readings(spark, *rows)
    scored_df = outliers.score_readings(
        archive_df, outliers.fit_metric_profiles(archive_df)
    )
    assert_same_rows(
        scored_df.groupBy("location").agg(count("*"), F.sum("score")),
        [("varied", 40, 4 * 39), ("constant", 40, None), ("dependent", 40, None)],
    )


def test_five_climate_clusters_explain_most_variance(spark, medium_tables):
    clusters_df = jobs.climate_clusters(spark, medium_tables)
    sql = """
        SELECT location, avg(temperature_c), avg(humidity), avg(pressure_mb), avg(wind_kph)
        FROM archive WHERE location IS NOT NULL
          AND list_count([temperature_c, humidity, pressure_mb, wind_kph]) = 4
        GROUP BY location HAVING count(*) >= 24
    """
    assert_same_rows(clusters_df.drop("cluster"), run_reference_sql(medium_tables, sql))

    features_pdf = clusters_df.drop("location").toPandas().set_index("cluster")
    z_scores = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    residuals = z_scores - z_scores.groupby("cluster").transform("mean")
    assert set(z_scores.index) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.35 * (z_scores**2).sum().sum()


def test_identical_cities_are_assigned_to_same_cluster(spark):
    archive_df = readings(spark, *(reading(location=name) for name in "ab" * 24))
    clusters_df = climates.cluster_profiles(climates.build_climate_profiles(archive_df))
    assert collect_rows(clusters_df.select("cluster")) == [(0,), (0,)]


def test_forecast_outperforms_persistence_baseline(spark, medium_tables):
    forecasts_df = jobs.forecast_temperature(spark, medium_tables)
    sql = """
        SELECT a.location, a.hour_start, a.avg_temp, b.avg_temp
        FROM hourly_means a JOIN hourly_means b
          ON a.location = b.location AND b.hour_start = a.hour_start + INTERVAL 3 HOUR
        WHERE a.hour_start >= '2024-01-24'
    """
    assert_same_rows(
        forecasts_df.drop("predicted"), run_reference_sql(medium_tables, sql)
    )
    forecasts_pdf = forecasts_df.toPandas()
    mae = (forecasts_pdf.predicted - forecasts_pdf.actual).abs().mean(skipna=False)
    assert mae <= 0.7 * (forecasts_pdf.current_temp - forecasts_pdf.actual).abs().mean()


def test_storm_model_ranks_positives_above_negatives(spark, medium_tables):
    predictions_df = jobs.predict_storm_warning(spark, medium_tables)
    sql = """
        WITH lows AS (
            SELECT location, date_trunc('hour', timestamp) AS hour_start, min(value) AS low
            FROM archive_values WHERE metric = 'pressure_mb' GROUP BY ALL)
        SELECT a.location, a.hour_start, min(b.low) < 995
        FROM lows a JOIN lows b ON a.location = b.location
         AND b.hour_start > a.hour_start AND b.hour_start <= a.hour_start + INTERVAL 6 HOUR
        WHERE a.low >= 995 AND a.hour_start >= '2024-01-24' GROUP BY ALL
    """
    assert_same_rows(
        predictions_df.drop("probability"), run_reference_sql(medium_tables, sql)
    )
    pdf = predictions_df.toPandas()
    assert pdf.probability.between(0, 1).all()
    positive_probs = pdf.probability[pdf.actual]
    negative_probs = pdf.probability[~pdf.actual]
    assert (
        np.greater.outer(positive_probs.to_numpy(), negative_probs.to_numpy()).mean()
        >= 0.65
    )


def test_imputation_outperforms_majority_class_baseline(spark, medium_tables):
    imputed_df = jobs.impute_condition_class(spark, medium_tables)
    sql = """
        SELECT reading_id, if(condition <> '', condition_class, NULL) AS known FROM archive_classed
        WHERE list_count([temperature_c, humidity, pressure_mb, wind_kph]) = 4
          AND (timestamp >= '2024-01-24' OR known IS NULL)
    """
    assert_same_rows(
        imputed_df.drop("predicted_class"), run_reference_sql(medium_tables, sql)
    )
    imputed_pdf = imputed_df.toPandas()
    assert imputed_pdf.predicted_class.notna().all()
    labelled_pdf = imputed_pdf.dropna()
    baseline = labelled_pdf.actual_class.value_counts(normalize=True).max()
    assert (
        labelled_pdf.predicted_class == labelled_pdf.actual_class
    ).mean() >= baseline + 0.15


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (jobs.forecast_temperature, "predicted"),
        (jobs.predict_storm_warning, "probability"),
    ],
)
def test_future_readings_do_not_leak_into_predictions(
    spark, medium_tables, tmp_path, job, output
):
    is_future = col("timestamp") >= timestamp_literal(
        HOLDOUT_START + timedelta(hours=1)
    )
    perturbed_columns = {
        name: col(name) - when(is_future, 50).otherwise(0) for name in METRICS
    }
    archive_df = Tables(spark, medium_tables).readings()
    archive_df.withColumns(perturbed_columns).write.parquet(
        f"{tmp_path}/readings.parquet"
    )

    def predict_first_hour(data_dir):
        df = job(spark, data_dir).where(
            col("hour_start") == timestamp_literal(HOLDOUT_START)
        )
        return df.select("location", output)

    expected = collect_rows(predict_first_hour(medium_tables))
    assert expected
    assert_same_rows(predict_first_hour(str(tmp_path)), expected)


@pytest.mark.parametrize("copies", [1000, 4000])
def test_training_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, copies
):
    original_fit = DecisionTreeClassifier.fit
    partition_sizes = []

    def count_and_fit(estimator, df):
        partition_sizes.extend(
            size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", count_and_fit)
    monkeypatch.setattr(training, "_EXAMPLES_PER_TASK", 500)
    archive_df = readings(
        spark, *[reading(), reading(humidity=99.0, condition="Rain")] * copies
    )
    training_df = condition_classifier.prepare_classifier_input(archive_df.coalesce(1))
    model = condition_classifier.train_classifier(training_df)
    assert sum(partition_sizes) == 2 * copies
    assert max(partition_sizes) <= 600
    predictions_df = condition_classifier.with_predicted_class(training_df, model)
    assert_same_rows(
        predictions_df.groupBy("actual_class", "predicted_class").count(),
        [("clear", "clear", copies), ("rain", "rain", copies)],
    )


def test_holdout_labels_do_not_leak_into_training(spark, medium_tables, tmp_path):
    is_holdout = (col("timestamp") >= timestamp_literal(HOLDOUT_START)) & (
        col("condition") != ""
    )
    relabelled = when(is_holdout, "Windy").otherwise(col("condition"))
    archive_df = Tables(spark, medium_tables).readings()
    archive_df.withColumn("condition", relabelled).write.parquet(
        f"{tmp_path}/readings.parquet"
    )
    expected_df, actual_df = (
        jobs.impute_condition_class(spark, data_dir).select(
            "reading_id", "predicted_class"
        )
        for data_dir in (medium_tables, str(tmp_path))
    )
    assert_same_rows(actual_df, collect_rows(expected_df))
