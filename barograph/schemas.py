"""Schemas for weather readings, the library's core entity, and related datasets."""

METRICS = ("temperature_c", "humidity", "pressure_mb", "wind_kph")
READING_FIELDS = ("timestamp", "location", *METRICS, "condition")

# Maps each metric column to its metric type and unit in long-format records.
LONG_FORM = {
    "temperature_c": ("temperature", "celsius"),
    "humidity": ("humidity", "percent"),
    "pressure_mb": ("pressure", "hPa"),
    "wind_kph": ("wind", "kph"),
}

READING = (
    "timestamp timestamp, location string, temperature_c double, humidity double, "
    "pressure_mb double, wind_kph double, condition string"
)
ARCHIVED_READING = f"reading_id bigint, {READING}"
MESSAGE = (
    "message_id bigint, topic_partition bigint, topic_offset bigint, "
    "received_at timestamp, value binary"
)
REJECTED_MESSAGE = f"{MESSAGE}, reason string"
RESPONSE = "response_id bigint, fetched_at timestamp, requested string, status_code int, body string"
DOCUMENT = (
    "object_id string, native_time timestamp, timestamp string, location string, "
    "temperature_c string, humidity string, pressure_mb string, wind_kph string, "
    "condition string, extra string"
)
TYPED_DOCUMENT = f"object_id string, {READING}, extra string"
MEASUREMENT = (
    "sensor_id string, timestamp timestamp, metric_type string, value double, "
    "unit string, location string"
)
SENSOR = "sensor_id string, location string, metric_type string, unit string"
CITY = "location string, province string, lat double, lon double, utc_offset_min int"
WATCHLIST = "location string"
DASHBOARD_VIEW = (
    "view_id bigint, opened_at timestamp, selected_cities array<string>, "
    "hist_range string, metric_choice string"
)
ALERT_RULE = (
    "rule_id bigint, rule_set string, priority int, metric string, comparison string, "
    "threshold double, alert_type string"
)

WINDOW_STATS = (
    "window_start timestamp, window_end timestamp, location string, "
    "avg_temp double, max_temp double, min_temp double, temp_stddev double, "
    "avg_humidity double, max_humidity double, min_humidity double, "
    "avg_pressure double, max_pressure double, min_pressure double, "
    "avg_wind double, reading_count bigint, computed_at timestamp"
)
ALERT = f"{READING}, alert_type string, severity string, alert_message string, detected_at timestamp"
