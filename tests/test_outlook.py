"""Location outlook, lead-time and forecast-stability reports on hand-built tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from skyrisk.operators import forecasts, reports
from skyrisk.plans.inputs import Inputs
from skyrisk.plans.jobs import build_mart
from tests.builders import body, location, locations_df, response, responses_df, task, tasks_df

AS_OF = "2026-10-24 06:00:00"


def _inputs(spark, tasks, locations, responses):
    return Inputs(
        spark,
        raw_tasks=tasks_df(spark, tasks),
        raw_locations=locations_df(spark, locations),
        responses=responses_df(spark, responses),
    )


def _outlook(spark, i, days=14):
    hazard = forecasts.location_day_hazard(i.latest(AS_OF))
    return reports.location_risk_outlook(i.locations, hazard, build_mart(i, AS_OF), AS_OF, days)


def test_outlook_starts_on_the_local_as_of_date(spark):
    # 06:00 UTC on 24 Oct is still 23 Oct in Los Angeles and already 24 Oct in Sydney.
    i = _inputs(
        spark,
        [],
        [location("SYD"), location("LAX", tz="America/Los_Angeles", country="US"), location("BAD", tz="Mars/X")],
        [],
    )
    rows = _outlook(spark, i, days=3).collect()
    by_loc = {}
    for r in rows:
        by_loc.setdefault(r.location_id, []).append((r.day_offset, r.outlook_date))
    assert set(by_loc) == {"SYD", "LAX"}
    assert sorted(by_loc["SYD"]) == [(0, date(2026, 10, 24)), (1, date(2026, 10, 25)), (2, date(2026, 10, 26))]
    assert sorted(by_loc["LAX"]) == [(0, date(2026, 10, 23)), (1, date(2026, 10, 24)), (2, date(2026, 10, 25))]
    assert all(r.hazard is None and r.outdoor_tasks == 0 and r.outdoor_budget == Decimal("0.00") for r in rows)


def test_outlook_counts_only_upcoming_outdoor_work(spark):
    tasks = [
        task("out1", scheduled="2026-10-25 09:00:00", budget=100.25),
        task("out2", scheduled="2026-10-25 10:00:00", budget=None),
        task("done", state="completed", scheduled="2026-10-25 09:00:00"),
        task("indoor", category="Tax Return", scheduled="2026-10-25 09:00:00"),
        task("mixed", category="Moving Help", scheduled="2026-10-25 09:00:00"),
        task("past", scheduled="2026-10-24 05:00:00"),
        task("late", scheduled="2026-12-25 09:00:00"),
        task("orphan", location_id="NOPE", scheduled="2026-10-25 09:00:00"),
    ]
    responses = [response(1, location_id="L1", text=body(start_day=24, days=2, wind=45.0))]
    i = _inputs(spark, tasks, [location("L1")], responses)
    rows = {r.outlook_date: r for r in _outlook(spark, i).collect()}
    assert len(rows) == 14
    day = rows[date(2026, 10, 25)]
    assert (day.outdoor_tasks, day.outdoor_budget) == (2, Decimal("100.25"))
    assert (day.wind_points, day.hazard) == (60, 60)
    assert rows[date(2026, 10, 24)].outdoor_tasks == 0
    assert rows[date(2026, 10, 26)].hazard is None
    assert sum(r.outdoor_tasks for r in rows.values()) == 2


def test_lead_days_are_whole_days_from_as_of(spark):
    tasks = [
        task("a", scheduled="2026-10-24 06:00:01"),
        task("b", scheduled="2026-10-25 05:59:59"),
        task("c", scheduled="2026-10-25 06:00:00", category="Tax Return"),
        task("d", scheduled="2026-10-24 06:00:00"),
        task("e", state="open", scheduled="2026-10-26 06:00:00"),
    ]
    i = _inputs(spark, tasks, [location("L1")], [])
    rows = {r.lead_days: r for r in reports.risk_by_lead_time(build_mart(i, AS_OF), AS_OF).collect()}
    assert sorted(rows) == [0, 1]
    assert (rows[0].upcoming, rows[0].unknown, rows[0].scored) == (2, 2, 0)
    assert (rows[1].upcoming, rows[1].low) == (1, 1)


def test_stability_averages_absolute_changes_per_lead(spark):
    responses = [
        response(1, fetched="2026-10-22 05:00:00", text=body(start_day=24, days=2, rain=1.0, wind=10.0)),
        response(2, fetched="2026-10-23 05:00:00", text=body(start_day=24, days=2, rain=4.0, wind=6.0)),
        response(3, fetched="2026-10-24 05:00:00", text=body(start_day=24, days=2, rain=2.0, wind=6.0)),
    ]
    i = _inputs(spark, [], [location("L1")], responses)
    out = {r.lead_days: r for r in reports.forecast_stability_by_lead(forecasts.forecast_revisions(i.forecasts)).collect()}
    # Fetch of the 23rd revises the 24th (lead 1) and 25th (lead 2); fetch of the 24th revises both again (leads 0, 1).
    assert {k: v.revisions for k, v in out.items()} == {0: 1, 1: 2, 2: 1}
    assert out[1].mean_abs_precipitation_change == 2.5
    assert out[1].mean_abs_wind_change == 2.0
    assert out[0].mean_abs_wind_change == 0.0
