"""Locations: cleaned zones, placing tasks, orphans and local work dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrisk.functions.time import local_date, utc_date
from skyrisk.functions.zones import valid_zone_or_null
from skyrisk.operators.joins import left_join_spread
from skyrisk.schemas import LOCATION_COLUMNS, TASK_COLUMNS


def stg_locations(raw_locations: DataFrame) -> DataFrame:
    """The six location columns; a zone that is not a valid IANA name becomes NULL.

    Nothing else is corrected and no row is dropped.
    """
    return raw_locations.select(*LOCATION_COLUMNS).withColumn("timezone", valid_zone_or_null("timezone"))


def attach_locations(tasks: DataFrame, locations: DataFrame) -> DataFrame:
    """Tasks with city, country, lat, lng and timezone of the exactly equal location_id.

    ``locations`` is the output of ``stg_locations`` (unique on location_id). Tasks with
    a NULL or unknown location keep NULL place columns and ``is_orphan = true``.
    """
    places = locations.select(
        "location_id", "city", "country", "lat", "lng", "timezone", F.lit(True).alias("_placed")
    )
    joined = left_join_spread(tasks, places, ["location_id"], ["location_id"], row_id="task_id")
    return joined.withColumn("is_orphan", F.col("_placed").isNull()).drop("_placed")


def orphan_tasks(tasks: DataFrame, locations: DataFrame) -> DataFrame:
    """Tasks that cannot be placed: NULL location_id or no exactly equal location row."""
    known = locations.select("location_id", F.lit(True).alias("_known")).filter(F.col("location_id").isNotNull())
    placed = left_join_spread(tasks, known.distinct(), ["location_id"], ["location_id"], row_id="task_id")
    return placed.filter(F.col("_known").isNull()).select("task_id", "location_id", "state", "scheduled_at")


def with_local_dates(placed_tasks: DataFrame) -> DataFrame:
    """Adds scheduled_utc_date and scheduled_local_date (in the task's own zone)."""
    return placed_tasks.withColumns(
        {
            "scheduled_utc_date": utc_date("scheduled_at"),
            "scheduled_local_date": local_date("scheduled_at", "timezone"),
        }
    )


def task_local_dates(tasks: DataFrame, locations: DataFrame) -> DataFrame:
    """Per task: its zone and the UTC and local calendar dates of scheduled_at."""
    placed = attach_locations(tasks.select(*TASK_COLUMNS), locations)
    return with_local_dates(placed).select(
        "task_id", "location_id", "timezone", "scheduled_at", "scheduled_utc_date", "scheduled_local_date"
    )
