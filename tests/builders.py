"""Small hand-built raw tables for edge-case tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from skyrisk.schemas import FORECAST_RESPONSES, RAW_LOCATIONS, RAW_TASKS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def task(task_id, category="Gardening", location_id="L1", state="assigned", posted="2026-10-20 09:00:00",
         scheduled="2026-10-25 09:00:00", assigned="2026-10-21 09:00:00", budget=100.0, title="t"):
    return (
        task_id,
        title,
        category,
        location_id,
        utc(posted) if posted else None,
        state,
        budget,
        utc(assigned) if assigned else None,
        utc(scheduled) if scheduled else None,
    )


def tasks_df(spark, rows):
    return spark.createDataFrame(rows, RAW_TASKS)


def location(location_id="L1", tz="Australia/Sydney", country="AU", city="Town", lat=-33.0, lng=151.0):
    return (location_id, city, country, lat, lng, tz)


def locations_df(spark, rows):
    return spark.createDataFrame(rows, RAW_LOCATIONS)


def body(tz="Australia/Sydney", start_day=24, days=2, rain=0.0, wind=10.0, tmax=22.0, tmin=12.0, **override):
    daily = {
        "time": [f"2026-10-{start_day + i:02d}" for i in range(days)],
        "precipitation_sum": [rain] * days,
        "wind_speed_10m_max": [wind] * days,
        "temperature_2m_max": [tmax] * days,
        "temperature_2m_min": [tmin] * days,
    }
    daily.update(override)
    return json.dumps({"latitude": -33.0, "longitude": 151.0, "timezone": tz, "daily": daily})


def response(response_id, location_id="L1", fetched="2026-10-24 05:00:00", status=200, text=None, attempts=1,
             error=None, landed=None):
    fetched_at = utc(fetched)
    return (
        response_id,
        location_id,
        fetched_at,
        status,
        attempts,
        text,
        error,
        utc(landed) if landed else fetched_at,
    )


def responses_df(spark, rows):
    return spark.createDataFrame(rows, FORECAST_RESPONSES)
