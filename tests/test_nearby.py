"""Storm areas and borrowed forecasts against brute force over every pair of places."""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import Decimal

from skyrisk.operators import nearby

DAYS = [date(2026, 10, 24), date(2026, 10, 25)]
#: Odd coordinates: missing, not a number, out of range, at a pole and on either side of the date line.
ODD = [("odd0", None, 10.0), ("odd1", math.nan, 10.0), ("odd2", 91.0, 10.0), ("odd3", 10.0, -181.0), ("pole1", 90.0, 0.0), ("pole2", 89.95, 170.0), ("line1", -17.0, 179.95), ("line2", -17.0, -179.95)]


def km(a, b):
    if not all(v is not None and abs(v) <= most for p in (a, b) for v, most in zip(p, (90, 180))):
        return math.inf
    (lat1, lng1), (lat2, lng2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def made_up_places(count: int = 150) -> dict[str, tuple]:
    pick = random.Random(11)
    near = {f"p{i:03d}": (-33 + pick.uniform(0, 2.5), 151 + pick.uniform(0, 2.5)) for i in range(count)}
    return near | {f"chain{i:02d}": (40.0, 10 + 0.25 * i) for i in range(20)} | {i: (lat, lng) for i, lat, lng in ODD}


def test_areas_equal_brute_force(spark):
    pick, places = random.Random(12), made_up_places()
    hazard = {(day, p): pick.choice([None, 20, 60, 60, 80, 100]) if p[0] == "p" else 70 for day in DAYS for p in places}
    work = {(day, p): (pick.randint(0, 4), Decimal(pick.randint(0, 9000)) / 100) for day, p in hazard if pick.random() < 0.6}
    got = nearby.hazard_areas(
        spark.createDataFrame([(day, p, h) for (day, p), h in hazard.items()], "forecast_date date, location_id string, hazard int"),
        spark.createDataFrame([(p, *at) for p, at in places.items()], "location_id string, lat double, lng double"),
        spark.createDataFrame([(day, p, *w) for (day, p), w in work.items()], "scheduled_local_date date, location_id string, high long, budget_high decimal(18,2)"),
    )
    want = set()
    for day in DAYS:
        left = {p for p in places if (hazard[day, p] or 0) >= 60}
        while left:
            area, reached = set(), [min(left)]
            while reached:
                p = reached.pop()
                if p in left:
                    left.remove(p), area.add(p)
                    reached += [q for q in left if km(places[p], places[q]) <= 25]
            done = [work.get((day, p), (0, Decimal(0))) for p in area]
            want.add((day, min(area), len(area), max(hazard[day, p] for p in area), sum(h for h, _ in done), sum(b for _, b in done)))
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == want and len(rows) == len(want)
    assert any(r[1] == "chain00" and r[2] == 20 for r in rows) and any(r[1] == "line1" and r[2] == 2 for r in rows)


def test_borrowed_forecasts_equal_brute_force(spark):
    pick, places = random.Random(13), made_up_places(60)
    places |= {"twin1": (-32.0, 152.0), "twin2": (-32.0, 152.0)}  # equally near: the smaller id gives
    hazard = {(day, p): pick.choice([None, 40, 100]) if p[:4] != "twin" else 50 for day in DAYS for p in places if pick.random() < 0.5 or p[:4] == "twin"}
    tasks = [(f"T{i}", pick.choice([*places, "GONE"]), pick.choice(DAYS), 80, pick.choice(["no_forecast", "no_forecast", "scored"])) for i in range(300)]
    got = nearby.score_from_nearby(
        spark.createDataFrame(tasks, "task_id string, location_id string, scheduled_local_date date, sensitivity int, risk_status string"),
        spark.createDataFrame([(day, p, h) for (day, p), h in hazard.items()], "forecast_date date, location_id string, hazard int"),
        spark.createDataFrame([(p, *at) for p, at in places.items()], "location_id string, lat double, lng double"),
    )
    rows = {r["task_id"]: r for r in got.collect()}
    assert set(rows) == {t[0] for t in tasks if t[4] == "no_forecast"} and got.count() == len(rows)
    nowhere = (math.nan, math.nan)
    for task_id, place, day, _, _ in (t for t in tasks if t[4] == "no_forecast"):
        near = [(round(km(places.get(place, nowhere), places[p]), 6), p) for (d, p), h in hazard.items() if d == day and p != place and h is not None]
        far, donor = min((x for x in near if x[0] <= 50), default=(None, None))
        r = rows[task_id]
        assert r["donor_location_id"] == donor
        assert (r["weather_risk_score"], r["weather_risk_label"] == "unknown") == ((None, True) if donor is None else (hazard[day, donor] * 80 // 100, False))
        assert far is None or math.isclose(far, r["distance_km"], abs_tol=2e-6)
