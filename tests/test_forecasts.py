"""Forecast responses: every distinct response is either parsed or rejected with one reason."""

from __future__ import annotations

import json

from skyrisk.operators.forecasts import classify_responses, forecast_revisions, latest_forecasts, parse_forecasts, rejected_responses
from skyrisk.operators.places import stg_locations
from tests.builders import body, location, locations_df, response, responses_df


def classify(spark, responses, locations=None):
    locs = stg_locations(locations_df(spark, locations or [location("L1"), location("BAD", tz="Mars/X")]))
    return classify_responses(responses_df(spark, responses), locs)


def reasons(spark, responses, locations=None):
    c = classify(spark, responses, locations)
    return {r.response_id: r.reason for r in rejected_responses(c).collect()}, parse_forecasts(c).collect()


def test_each_reason(spark):
    cases = [
        response(1, text=body()),
        response(2, status=None, text=None, attempts=3, error="timeout after 10s (3 attempts)"),
        response(3, status=400, text='{"error":true}', error="HTTP 400"),
        response(4, text="{not json"),
        response(5, text="[1, 2]"),
        response(6, text=None),
        response(7, text=json.dumps({"timezone": "Australia/Sydney"})),
        response(8, text=json.dumps({"timezone": "Australia/Sydney", "daily": {}})),
        response(9, text=body(days=0)),
        response(10, text=body(wind_speed_10m_max=[1.0])),
        response(11, text=body(temperature_2m_min=None)),
        response(12, text=body(tz="GMT")),
        response(13, location_id="BAD", text=body(tz="Mars/X")),
        response(14, location_id="NOWHERE", text=body()),
        response(15, text='{"daily": {"time": ["2026-10-24"], "precipitation_sum": [1], "wind_speed_10m_max": [1], '
                          '"temperature_2m_max": [1], "temperature_2m_min": [1]}}'),
    ]
    got, rows = reasons(spark, cases)
    assert got == {
        2: "transport_error",
        3: "http_error",
        4: "malformed_json",
        5: "malformed_json",
        6: "malformed_json",
        7: "missing_daily",
        8: "missing_daily",
        9: "missing_daily",
        10: "ragged_arrays",
        11: "ragged_arrays",
        12: "wrong_timezone",
        13: "wrong_timezone",
        14: "wrong_timezone",
        15: "wrong_timezone",
    }
    assert sorted((r.response_id, str(r.forecast_date)) for r in rows) == [(1, "2026-10-24"), (1, "2026-10-25")]


def test_values_null_and_non_numbers(spark):
    text = body(precipitation_sum=[None, "2.5"], wind_speed_10m_max=[3, True], temperature_2m_max=[1.5e1, {"a": 1}])
    _, rows = reasons(spark, [response(1, text=text)])
    rows = sorted(rows, key=lambda r: r.forecast_date)
    assert [r.precipitation_mm for r in rows] == [None, None]
    assert [r.wind_max_kmh for r in rows] == [3.0, None]
    assert [r.temp_max_c for r in rows] == [15.0, None]
    assert str(rows[0].fetch_date) == "2026-10-24"


def test_repeated_response_counts_once(spark):
    same = response(1, text=body())
    got, rows = reasons(spark, [same, same, response(2, status=503, text="<html/>", error="HTTP 503"), response(2, status=503, text="<html/>", error="HTTP 503")])
    assert got == {2: "http_error"} and len(rows) == 2


def test_latest_and_revisions(spark):
    responses = [
        response(1, fetched="2026-10-23 05:00:00", text=body(start_day=23, days=3, rain=1.0)),
        response(2, fetched="2026-10-24 05:00:00", text=body(start_day=24, days=2, rain=3.0)),
        response(3, fetched="2026-10-24 05:00:00", text=body(start_day=24, days=2, rain=4.0)),
        response(4, fetched="2026-10-24 07:00:00", text=body(start_day=24, days=2, rain=9.0)),
    ]
    parsed = parse_forecasts(classify(spark, responses))
    latest = {str(r.forecast_date): (r.response_id, r.precipitation_mm) for r in latest_forecasts(parsed, "2026-10-24 06:00:00").collect()}
    assert latest == {"2026-10-23": (1, 1.0), "2026-10-24": (3, 4.0), "2026-10-25": (3, 4.0)}
    revisions = sorted((str(r.forecast_date), r.lead_days, r.precipitation_change) for r in forecast_revisions(parsed).collect())
    # Responses 2 and 3 share a fetch time: only the greater id (3) counts.
    assert revisions == [("2026-10-24", 0, 3.0), ("2026-10-24", 0, 5.0), ("2026-10-25", 1, 3.0), ("2026-10-25", 1, 5.0)]


def test_no_body_is_shuffled(spark):
    classified = classify(spark, [response(1, text=body()), response(1, text=body())])
    for df in (parse_forecasts(classified), rejected_responses(classified)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "first(location_id" in plan and "first(body#" not in plan
