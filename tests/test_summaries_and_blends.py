"""Stored daily summaries against exact counts, and blended forecasts against what was observed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from skyrisk.functions.time import instant_lit
from skyrisk.operators import activity, blending
from skyrisk.operators.bookings import latest_observations
from skyrisk.operators.forecasts import latest_forecasts
from skyrisk.plans import publish
from skyrisk.plans.inputs import Inputs
from skyrisk.schemas import WEATHER_COLUMNS
from skyrisk.sources.tables import materialize, read_table
from tests.builders import utc
from tests.conftest import sf_dir
from tests.test_changes import changes_df
from tests.test_incremental import as_set


def counted(daily):
    return {r["day"]: (r["tasks_1d"], r["tasks_7d"], r["tasks_28d"]) for r in activity.rolling_activity(daily).collect()}


def test_counts_of_days_weeks_and_four_weeks(spark, scratch_dir):
    changes = read_table(spark, sf_dir("0.01"), "task_state_changes")
    rows = changes.select(F.date_format(F.to_utc_timestamp("changed_at", "America/Los_Angeles"), "yyyy-MM-dd").alias("day"), "task_id").dropna().distinct().collect()
    ids: dict[date, set] = {}
    for r in rows:
        ids.setdefault(date.fromisoformat(r["day"]), set()).add(r["task_id"])
    got = counted(activity.add_daily_activity(changes, f"{scratch_dir}/daily"))
    assert set(got) == set(ids)
    off = []
    for day, counts in got.items():
        for span, n in zip(activity.SPANS, counts):
            exact = len(set().union(*[ids.get(day - timedelta(days=i), set()) for i in range(span)]))
            off.append(abs(n - exact) / exact)
    assert max(off) <= 0.15 and sorted(off)[int(0.95 * len(off))] <= 0.05


def test_summaries_of_another_folder_are_replaced(spark, scratch_dir):
    target = f"{scratch_dir}/daily"
    small = as_set(publish.active_tasks_rolling(spark, sf_dir("0.001"), target))
    assert as_set(publish.active_tasks_rolling(spark, sf_dir("0.01"), target)) != small
    assert as_set(publish.active_tasks_rolling(spark, sf_dir("0.001"), target)) == small
    later = changes_df(spark, [(10**9, "new", "2027-03-01 09:00:00", "assigned", None)])
    assert counted(activity.add_daily_activity(later, target))[date(2027, 3, 1)] == (1, 1, 1)


def test_changes_that_arrive_late_or_twice_merge_into_their_day(spark, scratch_dir):
    day = "2026-10-{:02d} 09:00:00".format
    first = changes_df(spark, [(1, "T1", day(1), "assigned", None), (2, "T2", day(1), None, None), (3, "T1", None, "done", None)])
    later = changes_df(spark, [(2, "T2", day(1), None, None), (4, "T3", day(1), "assigned", None), (5, "T1", day(9), "done", None)])
    path = f"{scratch_dir}/daily"
    assert counted(activity.add_daily_activity(first, path)) == {date(2026, 10, 1): (2, 2, 2)}
    want = {date(2026, 10, 1): (3, 3, 3), date(2026, 10, 9): (1, 1, 3)}
    for _ in range(2):
        assert counted(activity.add_daily_activity(later, path)) == want
    assert counted(activity.add_daily_activity(first.limit(0), path)) == want


def test_blends_are_nearer_to_the_weather_and_ignore_what_came_later(spark):
    i, as_of = Inputs(spark, sf_dir("0.1")), "2026-11-01 06:00:00"
    forecasts, observations = materialize(i.forecasts), read_table(spark, sf_dir("0.1"), "weather_observations")
    blended = materialize(blending.blend_forecasts(forecasts, observations, as_of))
    latest = latest_forecasts(forecasts, as_of).filter(F.col("forecast_date") > date(2026, 11, 1))
    assert blended.count() == latest.count() == blended.join(latest, ["location_id", "forecast_date"]).count()
    actual = latest_observations(observations).withColumnRenamed("observed_date", "forecast_date")
    three = blended.alias("b").join(latest.alias("l"), ["location_id", "forecast_date"]).join(actual.alias("o"), ["location_id", "forecast_date"])
    for c in WEATHER_COLUMNS:
        pairs = three.filter(f"b.{c} is not null and l.{c} is not null and o.{c} is not null")
        r = pairs.selectExpr(f"avg(abs(b.{c} - o.{c})) as blended", f"avg(abs(l.{c} - o.{c})) as latest", "count(*) as n").first()
        assert r["n"] >= 1000 and r["blended"] <= 0.75 * r["latest"], c
    assert blended.filter("precipitation_mm < 0 or wind_max_kmh < 0").isEmpty()
    later = observations.filter(F.col("recorded_at") > instant_lit(as_of)).withColumn("temp_max_c", F.lit(99.0))
    past = observations.filter(F.col("recorded_at") <= instant_lit(as_of))
    newer = forecasts.withColumns({"fetched_at": F.lit(utc("2026-11-02 06:00:00")), "temp_max_c": F.lit(99.0)})
    again = blending.blend_forecasts(forecasts.unionByName(newer), past.unionByName(later), as_of)
    both = blended.join(again.withColumnRenamed("temp_max_c", "again"), ["location_id", "forecast_date"])
    assert both.count() == blended.count() and both.filter("abs(temp_max_c - again) > 1e-9").isEmpty()


def test_blends_without_observations_or_values(spark):
    day = date(2026, 11, 3)
    rows = [(i, "L1", utc(f"2026-10-{20 + i} 05:00:00"), date(2026, 10, 20 + i), day, rain, None, 10.0 + i, None) for i, rain in ((1, -2.0), (2, None), (3, 4.0))]
    forecasts = spark.createDataFrame(rows, "response_id long, location_id string, fetched_at timestamp, fetch_date date, forecast_date date, precipitation_mm double, wind_max_kmh double, temp_max_c double, temp_min_c double")
    nothing = read_table(spark, sf_dir("0.01"), "weather_observations").limit(0)
    r = blending.blend_forecasts(forecasts, nothing, "2026-11-01 06:00:00").first()
    assert 2 < r["precipitation_mm"] < 4 and 12 < r["temp_max_c"] < 13 and r["wind_max_kmh"] is r["temp_min_c"] is None
