"""Declared schemas of the raw, forecast and mart tables."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TASKS = T.StructType(
    [
        T.StructField("task_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("state", T.StringType()),
        T.StructField("budget", T.DoubleType()),
        T.StructField("assigned_at", T.TimestampType()),
        T.StructField("scheduled_at", T.TimestampType()),
    ]
)
TASK_COLUMNS = RAW_TASKS.fieldNames()

RAW_LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
    ]
)
LOCATION_COLUMNS = RAW_LOCATIONS.fieldNames()

FORECAST_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

DAILY_FORECAST = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("fetch_date", T.DateType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("precipitation_mm", T.DoubleType()),
        T.StructField("wind_max_kmh", T.DoubleType()),
        T.StructField("temp_max_c", T.DoubleType()),
        T.StructField("temp_min_c", T.DoubleType()),
    ]
)
FORECAST_COLUMNS = DAILY_FORECAST.fieldNames()
WEATHER_COLUMNS = ["precipitation_mm", "wind_max_kmh", "temp_max_c", "temp_min_c"]

REJECTED_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("forecast_days", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

MART_COLUMNS = TASK_COLUMNS + [
    "city",
    "country",
    "timezone",
    "is_orphan",
    "scheduled_local_date",
    "exposure",
    "sensitivity",
    *WEATHER_COLUMNS,
    "risk_status",
    "weather_risk_score",
    "weather_risk_label",
    "scored_as_of",
]


def simple_type_names(schema: T.StructType) -> dict[str, str]:
    """Column name to Spark SQL type name, e.g. ``{'budget': 'double'}``."""
    return {f.name: f.dataType.simpleString() for f in schema.fields}
