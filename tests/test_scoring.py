"""Risk status, score and label on hand-built tasks, locations and forecast responses."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from skyrisk.plans.inputs import Inputs
from skyrisk.plans.jobs import build_mart
from tests.builders import body, location, locations_df, response, responses_df, task, tasks_df

AS_OF = "2026-10-24 06:00:00"


def score(spark, tasks, locations=None, responses=None):
    locs = locations_df(spark, locations or [location("L1"), location("BAD", tz="Mars/X")])
    resp = responses_df(spark, responses if responses is not None else [])
    mart = build_mart(Inputs(spark, raw_tasks=tasks_df(spark, tasks), raw_locations=locs, responses=resp), AS_OF)
    return {r.task_id: r for r in mart.collect()}


def weather(**kw):
    # Sydney work on 2026-10-25 09:00 UTC is local 2026-10-25; forecast covers 24-25 Oct.
    return [response(1, text=body(**kw))]


CASES = [
    ({}, "scored", 0, "low"),
    ({"rain": 0.99}, "scored", 0, "low"),
    ({"rain": 1.0}, "scored", 30, "medium"),
    ({"rain": 5.0}, "scored", 60, "high"),
    ({"rain": 15.0}, "scored", 100, "high"),
    ({"rain": 1.0, "wind": 60.0}, "scored", 100, "high"),
    ({"tmin": -3.0}, "scored", 60, "high"),
    ({"tmax": 32.0}, "scored", 30, "medium"),
    ({"tmin": 2.0}, "scored", 30, "medium"),
    ({"wind": 40.0}, "scored", 60, "high"),
]


@pytest.mark.parametrize("change,status,points,label", CASES)
def test_gardening_weather_cases(spark, change, status, points, label):
    r = score(spark, [task("T1")], responses=weather(**change))["T1"]
    assert (r.risk_status, r.weather_risk_score, r.weather_risk_label) == (status, points, label)


def test_category_sensitivity(spark):
    rows = score(
        spark,
        [task("T1", category="Photography"), task("T2", category="Pet Sitting"), task("T3", category="Tax Return"),
         task("T4", category="gardening"), task("T5", category=None)],
        responses=weather(rain=1.0, tmax=40.0),
    )
    assert rows["T1"].weather_risk_score == 50 and rows["T1"].exposure == "mixed"
    assert rows["T2"].weather_risk_score == 50 and rows["T2"].weather_risk_label == "medium"
    assert (rows["T3"].risk_status, rows["T3"].weather_risk_score, rows["T3"].weather_risk_label) == ("not_sensitive", 0, "low")
    assert rows["T4"].exposure == "mixed" and rows["T5"].sensitivity == 50


def test_photography_rain_is_low(spark):
    r = score(spark, [task("T1", category="Photography")], responses=weather(rain=1.0))["T1"]
    assert (r.weather_risk_score, r.weather_risk_label) == (15, "low")


def test_missing_data_is_never_low(spark):
    rows = score(
        spark,
        [
            task("T1", location_id="NOPE"),
            task("T2", location_id=None),
            task("T3", location_id="BAD"),
            task("T4", scheduled="2026-11-20 09:00:00"),
            task("T5", category="Tax Return", location_id="NOPE"),
        ],
        responses=weather(rain=50.0),
    )
    for t in ("T1", "T2", "T3"):
        assert (rows[t].risk_status, rows[t].weather_risk_score, rows[t].weather_risk_label) == ("unknown_location", None, "unknown")
    assert rows["T1"].is_orphan and rows["T2"].is_orphan and not rows["T3"].is_orphan
    assert (rows["T4"].risk_status, rows["T4"].weather_risk_label) == ("no_forecast", "unknown")
    assert rows["T5"].risk_status == "not_sensitive"


def test_null_value_and_future_fetch_give_no_forecast(spark):
    null_rain = [response(1, text=body(precipitation_sum=[None, None]))]
    assert score(spark, [task("T1")], responses=null_rain)["T1"].risk_status == "no_forecast"
    late = [response(1, fetched="2026-10-24 06:00:01", text=body(rain=20.0))]
    assert score(spark, [task("T1")], responses=late)["T1"].risk_status == "no_forecast"
    at_cutoff = [response(1, fetched="2026-10-24 06:00:00", text=body(rain=20.0))]
    assert score(spark, [task("T1")], responses=at_cutoff)["T1"].weather_risk_score == 100


def test_not_upcoming_cases(spark):
    rows = score(
        spark,
        [
            task("T1", state="cancelled"),
            task("T2", scheduled=None),
            task("T3", scheduled="2026-10-24 06:00:00"),
            task("T4", state="Assigned"),
            task("T5", state="assigned", posted="2026-10-19 09:00:00"),
            task("T5", state="cancelled", posted="2026-10-22 09:00:00"),
        ],
        responses=weather(rain=20.0),
    )
    for t in ("T1", "T2", "T3", "T4", "T5"):
        assert (rows[t].risk_status, rows[t].weather_risk_score, rows[t].weather_risk_label) == ("not_upcoming", None, "unknown")
    assert len(rows) == 5


def test_newest_fetch_wins_even_when_it_landed_first(spark):
    responses = [
        response(1, fetched="2026-10-24 05:00:00", text=body(rain=0.0), landed="2026-10-24 05:01:00"),
        response(2, fetched="2026-10-23 05:00:00", text=body(rain=20.0), landed="2026-10-24 05:30:00"),
    ]
    assert score(spark, [task("T1")], responses=responses)["T1"].weather_risk_score == 0


def test_worse_weather_never_lowers_score(spark):
    import itertools

    values = {"rain": [0.0, 1.0, 4.9, 5.0, 20.0], "wind": [0.0, 25.0, 59.9, 60.0], "tmax": [20.0, 36.0, 45.0], "tmin": [10.0, 2.0, -3.0, -20.0]}
    grid = list(itertools.product(*values.values()))
    tasks = [task(f"T{i}", location_id=f"L{i}") for i in range(len(grid))]
    locs = [location(f"L{i}") for i in range(len(grid))]
    resp = [response(i, location_id=f"L{i}", text=body(rain=r, wind=w, tmax=hi, tmin=lo)) for i, (r, w, hi, lo) in enumerate(grid)]
    rows = score(spark, tasks, locs, resp)
    by_values = {g: rows[f"T{i}"].weather_risk_score for i, g in enumerate(grid)}
    order = {k: v for k, v in values.items()}
    for g, s in by_values.items():
        for axis, name in enumerate(order):
            seq = order[name]
            idx = seq.index(g[axis])
            if idx + 1 < len(seq):
                worse = list(g)
                worse[axis] = seq[idx + 1]
                assert by_values[tuple(worse)] >= s


def test_one_row_per_task(spark):
    raw = tasks_df(spark, [task("T1"), task("T1"), task("T2", posted=None), task("T2"), task(None)])
    locs = locations_df(spark, [location("L1")])
    mart = build_mart(Inputs(spark, raw_tasks=raw, raw_locations=locs, responses=responses_df(spark, weather())), AS_OF)
    assert sorted(r.task_id for r in mart.collect()) == ["T1", "T2"]
