"""Loads and reruns that must not lose, keep or let through wrong rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyrisk.operators.forecasts import classify_responses, distinct_responses
from skyrisk.schemas import RAW_LOCATIONS, RAW_TASKS
from skyrisk.sources import tables
from skyrisk.sources.forecast_service import FETCH_SCHEMA, land_responses
from skyrisk.sources.versions import publish, read_version, replace_all, replace_parts, store_rows, versions


def test_failed_replacement_keeps_the_old_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    tables.replace_table(spark.range(3), path)
    with pytest.raises(Exception):
        tables.replace_table(spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), path)
    assert read_version(spark, path).count() == 3


def test_covered_partition_without_rows_is_emptied(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "x int, day string")
    tables.write_partitions(rows, path, "day")
    tables.write_partitions(rows.filter("x = 1").withColumn("x", F.lit(9)), path, "day", covered=rows.filter("x < 3"))
    assert sorted(tuple(r) for r in read_version(spark, path).collect()) == [(3, "c"), (9, "a")]


@pytest.mark.parametrize("change", [lambda d: d.drop("budget"), lambda d: d.withColumn("budget", F.lit("x"))])
def test_each_file_of_a_task_folder_is_checked(spark, scratch_dir, change):
    source, target = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    good = spark.createDataFrame([("T1", "t", "c", "L", None, "open", 1.0, None, None)], RAW_TASKS)
    good.write.parquet(source)
    tables.load_raw_tasks(spark, [source], target)
    change(good).write.mode("append").parquet(source)
    with pytest.raises(tables.SchemaMismatch):
        tables.load_raw_tasks(spark, [source], target)
    assert read_version(spark, target).count() == 1


def test_location_seed_quoting_and_header(spark, scratch_dir):
    csv, target = os.path.join(scratch_dir, "seed.csv"), os.path.join(scratch_dir, "out")
    with open(csv, "w", encoding="utf-8") as f:  # made-up places
        f.write('location_id,city,country,lat,lng,timezone\nL1,"Quote ""Q"", Town",AU,1.5,2.5,""\nL2,Plain,,,,\n')
    got = sorted(tuple(r) for r in tables.load_location_seed(spark, csv, target).collect())
    assert got == [("L1", 'Quote "Q", Town', "AU", 1.5, 2.5, ""), ("L2", "Plain", None, None, None, None)]
    with open(csv, "w", encoding="utf-8") as f:
        f.write("LOCATION_ID,City,country,lat,lng,timezone\nL1,a,b,1,2,c\n")
    with pytest.raises(tables.SchemaMismatch):
        tables.load_location_seed(spark, csv, target)


def test_body_must_be_one_object(spark):
    good = '{"timezone":"Europe/London","daily":{"time":["2026-10-24"],"precipitation_sum":[1],"wind_speed_10m_max":[1],"temperature_2m_max":[1],"temperature_2m_min":[1]}}'
    bodies = [good, f" {good}\n", good + " trailing", good + good, good + "}", f"{good},{good}", "[1]", "", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "response_id long, body string").selectExpr(
        "response_id", "'L' as location_id", "timestamp'2026-10-24 05:00:00' as fetched_at", "200 as http_status", "1 as attempts", "body", "cast(null as string) as error", "current_timestamp() as landed_at")
    places = spark.createDataFrame([("L", "a", "GB", 1.0, 1.0, "Europe/London")], RAW_LOCATIONS)
    reasons = {r["response_id"]: r["reason"] for r in classify_responses(distinct_responses(rows), places).collect()}
    assert reasons == {i: None if i < 2 else "malformed_json" for i in range(len(bodies))}


def test_each_fetch_is_added_with_ids_of_its_own(spark, scratch_dir):
    path = os.path.join(scratch_dir, "landed")
    fetched = spark.sql("select 'L' as location_id, timestamp'2026-10-24 05:00:00' as fetched_at, 200 as http_status, 1 as attempts, '{}' as body, cast(null as string) as error")
    assert fetched.schema.simpleString() == spark.createDataFrame([], FETCH_SCHEMA).schema.simpleString()
    assert land_responses(fetched, path).count() == land_responses(fetched, path).count() == 1
    assert spark.read.parquet(path).select("response_id").distinct().count() == 2


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_write_that_dies_leaves_the_version_before(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    first = replace_all(spark.range(10), path)
    store_rows(spark.range(4), path)  # rows stored, but the run dies before its version is published
    os.makedirs(os.path.join(path, "versions", "version=2", "_temporary"))  # or while it is
    assert versions(spark, path) == [1] and read_version(spark, path).count() == 10
    replace_all(first.filter("id > 6"), path)
    assert rows_of(read_version(spark, path)) == [(7,), (8,), (9,)] and read_version(spark, path, 1).count() == 10


def test_replaced_partitions_and_old_versions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    days = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 2)], "x int, `odd name` string, day int")
    replace_all(days, path, by="day")
    replace_parts(days.filter("x = 2").withColumn("x", F.lit(9)), path, "day", covered=[None, 1])
    assert rows_of(read_version(spark, path)) == [(3, "c", 2), (9, "b", 1)]
    assert read_version(spark, path, 1).count() == 3
    assert rows_of(read_version(spark, path, only={"day": [1, 7]})) == [(9, "b", 1)]
    replace_all(days.limit(0), path, by="day")
    assert read_version(spark, path).schema == days.schema and read_version(spark, path).count() == 0
    assert publish(spark, path, days.schema, {}) == 4


def test_no_table_and_unknown_version(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_version(spark, os.path.join(scratch_dir, "none"))
    replace_all(spark.range(1), os.path.join(scratch_dir, "t"))
    with pytest.raises(FileNotFoundError):
        read_version(spark, os.path.join(scratch_dir, "t"), 5)
