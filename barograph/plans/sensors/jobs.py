"""Jobs that validate, aggregate, pivot and calibrate sensor measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barograph.models.calibration import fit_sensor_corrections
from barograph.operators import measurements
from barograph.schemas import MEASUREMENT
from barograph.sources.tables import Tables
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import cached, job_folder


def validate_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split measurements into clean and quarantine tables, and count them by validation result."""
    tables = Tables(spark, data_dir)
    job_dir = job_folder(spark, output_dir)
    clean = VersionedTable(spark, f"{job_dir}/clean", MEASUREMENT)
    quarantine = VersionedTable(
        spark, f"{job_dir}/quarantine", f"{MEASUREMENT}, verdict string"
    )

    with cached(
        measurements.classify_measurements(tables.measurements(), tables.sensors())
    ) as classified_df:
        clean.replace(classified_df.filter(col("verdict") == "ok").drop("verdict"))
        quarantine.replace(classified_df.filter(col("verdict") != "ok"))

    valid_df = clean.read().withColumn("verdict", lit("ok"))
    return measurements.count_verdicts(valid_df.unionByName(quarantine.read()))


def sensor_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics per sensor, metric and unit."""
    return measurements.sensor_stats(Tables(spark, data_dir).measurements())


def measurements_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sensor measurements into one wide-format reading per city and 15-minute window."""
    return measurements.to_wide_readings(Tables(spark, data_dir).measurements())


def calibrate_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a correction for each temperature sensor against the provider's readings for its city."""
    tables = Tables(spark, data_dir)
    return fit_sensor_corrections(
        tables.measurements(), tables.sensors(), tables.readings()
    )
