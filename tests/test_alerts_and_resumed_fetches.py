"""Stale-forecast alerts whatever the batches, and fetch runs that finish what an earlier one began."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from skyrisk.sources.forecast_service import fetch_in_groups, fetch_remaining, read_answers
from skyrisk.streaming.alerts import stream_stale_forecast_alerts
from tests.builders import body, location, locations_df, response, responses_df, utc

START = datetime(2026, 10, 20)


def stale_periods(events: list[tuple[int, int]], clock: int, limit: int) -> list[tuple]:
    """(opened, closed, newest fetch by then) in hours, by looking at every gap between landings."""
    out, newest = [], None
    moments = sorted({landed for landed, _ in events})
    for at, until in zip(moments, [*moments[1:], None]):
        newest = max(f for landed, f in events if landed <= at)
        opened, end = max(at, newest + limit), clock if until is None else until
        if opened < end or (opened == at and newest + limit < at):
            if out and out[-1][1] == at and newest + limit < at:
                out[-1][1] = until  # still stale after this landing
            elif not (out and out[-1][1] is None):
                out.append([opened, until, newest])
    return [tuple(x) for x in out]


def hours(moment) -> int | None:
    return None if moment is None else round((moment.timestamp() - utc(str(START)).timestamp()) / 3600)


def at(hour: int) -> str:
    return str(START + timedelta(hours=hour))


@pytest.mark.parametrize("batches", [1, 4])
def test_alerts_equal_brute_force_across_restarts(spark, scratch_dir, batches):
    pick = random.Random(21)
    rows, events = [], {}
    for i in range(60):
        place, landed = f"L{pick.randint(0, 6)}", pick.randint(40, 400)
        fetched, good = landed - pick.choice([0, 1, 2, 10, 31, 50]), pick.random() < 0.8
        rows.append(response(i, place, at(fetched), text=body() if good else "no", landed=at(landed)))
        if good:
            events.setdefault(place, []).append((landed, fetched))
    rows += rows[:5] + [response(99, "L0", at(430), status=503, landed=at(430))]
    rows.sort(key=lambda r: r[7])
    places = locations_df(spark, [location(f"L{i}") for i in range(8)])
    size = -(-len(rows) // batches)
    for n in range(batches):  # each batch is a run of its own that goes on from the checkpoint
        responses_df(spark, rows[n * size : (n + 1) * size]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        got = stream_stale_forecast_alerts(spark, f"{scratch_dir}/landing", places, *[f"{scratch_dir}/{x}" for x in ("standing", "closed", "checkpoint")])
    found = sorted(((r["location_id"], hours(r["opened_at"]), hours(r["closed_at"]), hours(r["last_fetched_at"])) for r in got.collect()), key=str)
    want = sorted(((p, *x) for p, e in events.items() for x in stale_periods(e, 430, 30)), key=str)
    assert found == want and any(x[2] is None for x in found) and any(x[2] is not None for x in found)


class Service:
    """Made-up answers for the test: even places answer, odd ones time out."""

    def get(self, url, params, timeout):
        return (200, f"{url}", None) if params["latitude"] % 2 == 0 else (None, None, "timed out")


class Refuses:
    def get(self, url, params, timeout):
        raise AssertionError("asked again")


def test_a_stopped_fetch_goes_on_where_it_stopped(spark, scratch_dir):
    rows = [(f"L{i}", float(i), 0.0, "UTC", 16, utc("2026-10-24 06:00:00"), None if i % 3 else f"own{i}") for i in range(20)]
    requests = spark.createDataFrame(rows, "location_id string, lat double, lng double, timezone string, forecast_days int, fetched_at timestamp, url string")
    path = f"{scratch_dir}/answers"
    next(fetch_in_groups(requests, path, Service(), groups=3, backoff_s=0.0))
    early = read_answers(spark, path).count()
    assert 0 < early < 20
    done = fetch_remaining(requests, path, Service(), groups=3, backoff_s=0.0)
    got = {r["location_id"]: r for r in done.collect()}
    assert done.count() == len(got) == 20 and done.filter("run = 1").count() == early and done.filter("run = 2").count() == 20 - early
    assert all((r["http_status"] == 200) == (int(p[1:]) % 2 == 0) for p, r in got.items())
    assert got["L6"]["body"] == "own6" and got["L1"]["attempts"] == 3 and got["L1"]["error"] == "timed out"
    assert fetch_remaining(requests, path, Refuses(), groups=3).count() == 20
    assert fetch_remaining(requests.limit(0), f"{scratch_dir}/none", Refuses()).filter(F.col("run") > 0).count() == 0
