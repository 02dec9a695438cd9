"""Boundary and edge case tests for alerts, advisories and condition classification."""

import math

import pytest
from pyspark.sql.functions import col

from barograph.functions.conditions import condition_class, condition_icon
from barograph.functions.numbers import format_double
from barograph.functions.thresholds import AlertRule, Threshold
from barograph.operators.alerts import detect_advisories, detect_alerts
from barograph.plans.alerts.jobs import custom_rule_alerts
from tests.builders import at, reading, readings, table
from tests.comparison import assert_same_rows, collect_rows


def test_alerts_use_first_matching_rule_and_severity_from_any_metric(spark):
    cases = [
        ((40, 95, 980), None),
        ((-5, 70, 1040), None),
        ((None, None, None), None),
        ((math.nan, math.nan, math.nan), None),
        (
            (45, 70, 1010),
            ("HIGH_TEMP", "WARNING", "High temperature detected: 45.0 °C"),
        ),
        (
            (45.1, 70, 1010),
            ("HIGH_TEMP", "CRITICAL", "High temperature detected: 45.1 °C"),
        ),
        (
            (41, 99, 1010),
            ("HIGH_TEMP", "CRITICAL", "High temperature detected: 41.0 °C"),
        ),
        (
            (-10, 70, 1010),
            ("LOW_TEMP", "WARNING", "Low temperature detected: -10.0 °C"),
        ),
        (
            (-10.1, 70, 1010),
            ("LOW_TEMP", "CRITICAL", "Low temperature detected: -10.1 °C"),
        ),
        (
            (30, 96, 965),
            ("HIGH_HUMIDITY", "CRITICAL", "High humidity detected: 96.0 %"),
        ),
        (
            (math.nan, 70, 970),
            ("LOW_PRESSURE", "WARNING", "Low pressure detected: 970.0 hPa"),
        ),
        (
            (None, None, 969),
            ("LOW_PRESSURE", "CRITICAL", "Low pressure detected: 969.0 hPa"),
        ),
        (
            (30, 70, 1100),
            ("HIGH_PRESSURE", "WARNING", "High pressure detected: 1100.0 hPa"),
        ),
    ]
    rows = [
        reading(temperature_c=t, humidity=h, pressure_mb=p) for (t, h, p), _ in cases
    ]
    alerts_df = detect_alerts(readings(spark, *rows), now=at(5))
    assert_same_rows(
        alerts_df.select(
            "reading_id", "alert_type", "severity", "alert_message", "detected_at"
        ),
        [
            (reading_id, *alert, at(5))
            for reading_id, (_, alert) in enumerate(cases, start=1)
            if alert
        ],
    )


def test_detect_alerts_accepts_custom_rules(spark):
    gale_rule = AlertRule("wind_kph", ">", 62, "GALE", "Gale", "kph")
    readings_df = readings(spark, *(reading(wind_kph=speed) for speed in (62, 70, 120)))
    alerts_df = detect_alerts(
        readings_df, rules=[gale_rule], critical=[Threshold("wind_kph", ">", 117)]
    )
    assert collect_rows(alerts_df.select("severity", "alert_message")) == [
        ("WARNING", "Gale detected: 70.0 kph"),
        ("CRITICAL", "Gale detected: 120.0 kph"),
    ]
    with pytest.raises(ValueError, match="comparison"):
        Threshold("wind_kph", ">=", 62)


def test_invalid_rules_are_reported(spark, awkward_tables, tmp_path):
    custom_rule_alerts(spark, awkward_tables, output_dir=str(tmp_path))
    report_df = spark.read.parquet(f"{tmp_path}/unusable_rules/*").select(
        "rule_id", "problem"
    )
    assert dict(collect_rows(report_df)) == {
        4: "no_threshold",
        5: "unknown_comparison",
        6: "unknown_metric",
        8: "unknown_metric",
    }


def test_all_matching_advisories_are_emitted(spark):
    latest_df = readings(
        spark,
        reading(
            location="at limits",
            temperature_c=39,
            humidity=50,
            pressure_mb=995,
            wind_kph=40,
        ),
        reading(
            location="unknown",
            temperature_c=math.nan,
            pressure_mb=None,
            wind_kph=math.nan,
        ),
        reading(location="a hair above", temperature_c=39, humidity=50.00000000000001),
        reading(location="half up", temperature_c=39.05, humidity=60),
        reading(location="glitch", temperature_c=math.inf),
        reading(
            location="all",
            temperature_c=42,
            humidity=80,
            pressure_mb=994.9,
            wind_kph=55,
        ),
    )
    assert collect_rows(
        detect_advisories(latest_df).select("location", "value", "message")
    ) == [
        ("a hair above", 40.0, "🔥 Extreme Heat Index: 40.0°C"),
        ("half up", 40.25, "🔥 Extreme Heat Index: 40.3°C"),
        ("glitch", math.inf, "🔥 Extreme Heat Index: Infinity°C"),
        ("all", 43.6, "🔥 Extreme Heat Index: 43.6°C"),
        ("all", 994.9, "⛈️ Storm Warning: Low Pressure 994.9 mb"),
        ("all", 55.0, "💨 Strong Winds: 55.0 kph"),
    ]


def test_condition_uses_first_class_with_matching_keyword(spark):
    expected = [
        ("Sunny with clouds", "clear", "☀️"),
        ("CLEAR", "clear", "☀️"),
        ("Cloudy with rain", "cloud", "☁️"),
        ("Snow grains", "rain", "🌧️"),
        ("Rain and thunder", "rain", "🌧️"),
        ("Windstorm", "storm", "⛈️"),
        ("x" * 5000 + "\nwindy", "wind", "💨"),
        ("Mist", "other", "🌍"),
        ("", "other", "🌍"),
        (None, "other", "🌍"),
    ]
    conditions_df = table(spark, "text string", [row[:1] for row in expected])
    classified_df = conditions_df.select(
        "text", condition_class("text"), condition_icon("text")
    )
    assert collect_rows(classified_df) == expected


def test_format_double_avoids_redundant_digits_and_scientific_notation(spark):
    values = [41.0, -10.1, 0.0, 0.0005, 12345678.9, 1e7, 0.1 + 0.2]
    values_df = table(spark, "value double", [(value,) for value in values])
    assert collect_rows(values_df.select(format_double(col("value")))) == [
        (repr(v),) for v in values
    ]
