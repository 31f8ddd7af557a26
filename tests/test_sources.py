"""Loads, schema checks, CSV seeds and the forecast service client."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyrisk.operators.forecasts import forecast_requests
from skyrisk.operators.places import stg_locations
from skyrisk.plans.publish import staging_view_sql
from skyrisk.schemas import RAW_LOCATIONS
from skyrisk.sources import tables
from skyrisk.sources.forecast_service import fetch_forecasts
from skyrisk.sources.forecast_source import forecast_source
from skyrisk.sources.versions import read_version
from tests.builders import location, locations_df, task, tasks_df, utc
from tests.conftest import sf_dir, spark_rows


def test_schema_check_reports_missing_extra_and_type(spark):
    df = spark.createDataFrame([("a", "b", 1)], "location_id string, city string, lat int")
    got = {(r.column_name, r.problem, r.expected_type, r.actual_type) for r in tables.source_schema_check(spark, {"raw_locations": df}).collect()}
    assert ("lat", "type", "double", "int") in got and ("lng", "missing", "double", None) in got
    ok = spark.read.parquet(f"{sf_dir('0.01')}/raw_tasks.parquet")
    assert tables.source_schema_check(spark, {"raw_tasks": ok}).count() == 0


def test_load_raw_tasks_replaces_and_checks_types(spark, scratch_dir):
    src = f"{sf_dir('0.01')}/raw_tasks.parquet"
    target = os.path.join(scratch_dir, "raw_tasks")
    first = tables.load_raw_tasks(spark, [src, src], target).count()
    again = tables.load_raw_tasks(spark, [src], target).count()
    assert first == 2 * again
    bad = os.path.join(scratch_dir, "bad")
    spark.read.parquet(src).withColumn("budget", F.col("budget").cast("string")).write.parquet(bad)
    with pytest.raises(tables.SchemaMismatch):
        tables.load_raw_tasks(spark, [bad], target)
    assert read_version(spark, target).count() == again


def test_one_odd_file_among_many_stops_the_load(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "many files")
    rows = tasks_df(spark, [task(f"T{i}") for i in range(30)])
    rows.repartition(12).write.parquet(folder)
    files = spark.read.parquet(folder).inputFiles()
    assert len(files) > 8 and tables.one_file_per_schema(spark, files) == [min(files)]
    assert tables.one_file_per_schema(spark, ["nowhere://a", "nowhere://b"]) == ["nowhere://a", "nowhere://b"]
    target = os.path.join(scratch_dir, "loaded")
    assert tables.load_raw_tasks(spark, [folder], target).count() == 30
    for odd in (rows.drop("budget"), rows.withColumn("budget", F.col("budget").cast("string"))):
        other = os.path.join(scratch_dir, f"odd-{len(odd.columns)}")
        rows.repartition(5).write.parquet(other)
        odd.coalesce(1).write.mode("append").parquet(other)
        assert len(tables.one_file_per_schema(spark, spark.read.parquet(other).inputFiles())) == 2
        with pytest.raises(tables.SchemaMismatch):
            tables.load_raw_tasks(spark, [other], target)
    assert read_version(spark, target).count() == 30


def test_location_seed_round_trip_and_failures(spark, scratch_dir):
    # Made-up places with awkward strings for the test.
    rows = [
        ("L1", " Ōtautahi ", "AU", -33.1, 151.25, "Australia/Sydney"),
        ("L2", "Comma, Town", None, None, None, ""),
        ("L3", 'Quote "Q"', "US", 1e-7, -0.0, "Europe/London "),
    ]
    src = spark.createDataFrame(rows, RAW_LOCATIONS)
    csv = os.path.join(scratch_dir, "seed")
    tables.write_location_seed(src, csv)
    target = os.path.join(scratch_dir, "locations")
    loaded = sorted(tuple(r) for r in tables.load_location_seed(spark, csv, target).collect())
    expected = sorted(rows)
    assert loaded == expected
    swapped = os.path.join(scratch_dir, "swapped")
    src.select("location_id", "city", "country", "lng", "lat", "timezone").write.option("header", True).csv(swapped)
    with pytest.raises(Exception):
        tables.load_location_seed(spark, swapped, target)
    text = os.path.join(scratch_dir, "text")
    spark.createDataFrame([("L9", "c", "AU", "north", "1.0", "Australia/Sydney")], "a string, b string, c string, d string, e string, f string").toDF(
        *RAW_LOCATIONS.fieldNames()).write.option("header", True).csv(text)
    with pytest.raises(Exception):
        tables.load_location_seed(spark, text, target)
    assert read_version(spark, target).count() == 3


class ScriptedTransport:
    """Answers each location with a fixed script of outcomes, one per try."""

    SCRIPTS = {
        "A": [(200, '{"ok": 1}', None)],
        "B": [(503, "busy", "HTTP 503"), (429, "slow", "HTTP 429"), (200, '{"ok": 2}', None)],
        "C": [(None, None, "timeout")] * 3,
        "D": [(400, '{"error": true}', "HTTP 400")],
    }

    def __init__(self):
        self.tries = {}

    def get(self, url, params, timeout):
        key = params["timezone"].split("/")[-1]
        step = self.tries.get(key, 0)
        self.tries[key] = step + 1
        script = self.SCRIPTS[key]
        return script[min(step, len(script) - 1)]


def test_fetch_retries_and_keeps_failures(spark):
    requests = spark.createDataFrame(
        [(k, 1.0, 2.0, f"Zone/{k}", 16, utc("2026-10-24 06:00:00")) for k in "ABCD"],
        "location_id string, lat double, lng double, timezone string, forecast_days int, fetched_at timestamp",
    ).repartition(1)
    got = {r.location_id: (r.http_status, r.attempts, r.body, r.error) for r in fetch_forecasts(requests, ScriptedTransport(), backoff_s=0.0).collect()}
    assert got["A"] == (200, 1, '{"ok": 1}', None)
    assert got["B"] == (200, 3, '{"ok": 2}', None)
    assert got["C"] == (None, 3, None, "timeout")
    assert got["D"] == (400, 1, '{"error": true}', "HTTP 400")


def test_the_service_is_a_data_source(spark, scratch_dir):
    path, at = os.path.join(scratch_dir, "requests"), utc("2026-10-24 06:00:00")
    requests = spark.createDataFrame(
        [(k, 1.0, 2.0, f"Zone/{k}", 16, at) for k in "ABCD"],
        "location_id string, lat double, lng double, timezone string, forecast_days int, fetched_at timestamp",
    )
    requests.repartition(3, "location_id").write.parquet(path)
    spark.dataSource.register(forecast_source(ScriptedTransport(), "scripted_forecasts"))
    read = spark.read.format("scripted_forecasts").option("backoff_s", 0)
    got = spark_rows(read.load(path))
    assert sorted(got) == sorted(spark_rows(fetch_forecasts(requests, ScriptedTransport(), backoff_s=0.0)))
    assert {r[0]: (r[1], r[3]) for r in got} == {"A": (at, 1), "B": (at, 3), "C": (at, 3), "D": (at, 1)}
    requests.limit(0).write.parquet(f"{path}-none")
    assert read.load(f"{path}-none").count() == 0


def test_forecast_requests_need_zone_coordinates_and_upcoming_work(spark):
    locs = locations_df(spark, [location("L1"), location("L2", tz="Mars/X"), location("L3", lat=None, lng=None), location("L4")])
    upcoming = tasks_df(spark, [task("T1", location_id=l) for l in ("L1", "L2", "L3", "NOPE")])
    got = forecast_requests(stg_locations(locs), upcoming, "2026-10-24 06:00:00").collect()
    assert [(r.location_id, r.forecast_days) for r in got] == [("L1", 16)]


def test_staging_views_are_sql(spark):
    sql = staging_view_sql("/x/raw_tasks.parquet", "/x/raw_locations.parquet")
    assert "row_number()" in sql["stg_tasks"] and "Australia/Sydney" in sql["stg_locations"]
