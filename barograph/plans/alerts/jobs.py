"""Jobs that apply the standard and user-defined alert rules to the full archive."""

from pyspark.sql import DataFrame, SparkSession

from barograph.analytics import alerting
from barograph.operators.alerts import apply_rule_table, unusable_rules
from barograph.schemas import ALERT_RULE
from barograph.sources.tables import Tables
from barograph.sources.versioned import VersionedTable
from barograph.sources.workspace import job_folder


def custom_rule_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply user-defined threshold rules to the archive, writing invalid rules to a report."""
    tables = Tables(spark, data_dir)
    path = f"{job_folder(spark, output_dir)}/unusable_rules"
    report = VersionedTable(spark, path, f"{ALERT_RULE}, problem string")
    report.replace(unusable_rules(tables.alert_rules()))
    return apply_rule_table(tables.readings(), tables.alert_rules())


def alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's alerts per day, type and severity."""
    return alerting.daily_alert_counts(Tables(spark, data_dir).readings())


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeated alerts into episodes with a start, an end and a peak."""
    return alerting.sessionize_alerts(Tables(spark, data_dir).readings())


def advisory_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the live advisories over the archive to find when each was raised and cleared."""
    return alerting.advisory_history(Tables(spark, data_dir).readings())


def alert_window_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its city's preceding five minutes, to help identify false alarms."""
    return alerting.alerts_with_context(Tables(spark, data_dir).readings())
