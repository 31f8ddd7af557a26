"""Local calendar dates and zone cleaning do not depend on the session time zone."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyrisk.functions.time import instant_lit, local_date, utc_date, utc_hour
from skyrisk.functions.zones import valid_zone_or_null
from skyrisk.operators.places import stg_locations
from tests.builders import locations_df, location, utc

LOCAL_DATE_CASES = [
    ("2024-01-16 12:59:00", "Australia/Sydney", date(2024, 1, 16)),
    ("2024-01-16 13:00:00", "Australia/Sydney", date(2024, 1, 17)),
    ("2024-01-16 13:00:00", "Australia/Brisbane", date(2024, 1, 16)),
    ("2024-01-16 14:00:00", "Australia/Darwin", date(2024, 1, 16)),
    ("2024-01-16 14:30:00", "Australia/Darwin", date(2024, 1, 17)),
    ("2024-01-16 07:00:00", "America/Los_Angeles", date(2024, 1, 15)),
    ("2024-04-06 15:30:00", "Australia/Sydney", date(2024, 4, 7)),
    ("2024-04-06 16:30:00", "Australia/Sydney", date(2024, 4, 7)),
    ("2024-07-16 23:45:00", "Europe/London", date(2024, 7, 17)),
    ("2026-10-24 13:00:00", "Australia/Sydney", date(2026, 10, 25)),
    ("2026-10-24 13:00:00", "Australia/Perth", date(2026, 10, 24)),
    ("2026-11-02 08:00:00", "America/Anchorage", date(2026, 11, 1)),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles", "Australia/Sydney"])
def test_local_dates_ignore_session_zone(spark, session_zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        rows = [(utc(ts), tz, expected) for ts, tz, expected in LOCAL_DATE_CASES] + [(None, "Europe/London", None), (utc("2024-01-01 00:00:00"), None, None)]
        df = spark.createDataFrame(rows, "ts timestamp, tz string, expected date")
        got = df.select(local_date("ts", "tz").alias("d"), "expected").collect()
        assert [r.d for r in got] == [r.expected for r in got]
        utc_days = df.select(utc_date("ts").alias("d")).collect()
        assert utc_days[0].d == date(2024, 1, 16)
        hours = spark.range(1).select(utc_hour(instant_lit("2026-10-24 06:59:59")).alias("h"), instant_lit("2026-10-24 06:00:00").alias("e"))
        r = hours.first()
        assert r.h == r.e
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_zone_names_kept_only_when_exact(spark):
    names = ["Australia/Sydney", "America/Anchorage", "Mars/X", "australia/sydney", "Europe/London ", "AEST", "GMT+10", "US/Pacific Time", "", None]
    df = spark.createDataFrame([(n,) for n in names], "tz string")
    got = [r.v for r in df.select(valid_zone_or_null("tz").alias("v")).collect()]
    assert got == ["Australia/Sydney", "America/Anchorage"] + [None] * 8


def test_stg_locations_keeps_rows_and_values(spark):
    # Made-up locations for the test; one has a bad zone and swapped-looking coordinates.
    raw = locations_df(spark, [location("A", tz="Mars/X", country="au", city=" Spacey Town ", lat=151.0, lng=-33.0), location("B")])
    rows = {r.location_id: r for r in stg_locations(raw).collect()}
    assert rows["A"].timezone is None and rows["A"].city == " Spacey Town " and rows["A"].country == "au"
    assert rows["A"].lat == 151.0 and rows["B"].timezone == "Australia/Sydney"
