"""Task histories, what became of labelled work, and the warehouse under catalog names."""

from __future__ import annotations

from datetime import date

from skyrisk.functions.time import instant
from skyrisk.operators import bookings
from skyrisk.plans import jobs, publish
from skyrisk.plans.inputs import Inputs
from skyrisk.sources.tables import table_path
from tests.builders import body, location, locations_df, response, responses_df, task, tasks_df, utc

CHANGES = "change_id long, task_id string, changed_at timestamp, state string, scheduled_at timestamp"
CUTOFFS = ("2026-10-23 06:00:00", "2026-10-24 06:00:00")


def changes_df(spark, rows):
    return spark.createDataFrame([(i, t, at and utc(at), state, when and utc(when)) for i, t, at, state, when in rows], CHANGES)


def test_tasks_are_scored_as_they_stood_at_each_cutoff(spark):
    changes = changes_df(spark, [
        (1, "moved", "2026-10-22 09:00:00", "assigned", "2026-10-24 09:00:00"),
        (1, "moved", "2026-10-22 09:00:00", "assigned", "2026-10-24 09:00:00"),  # the same change again
        (2, "moved", "2026-10-23 09:00:00", "assigned", "2026-10-25 09:00:00"),
        (3, "moved", "2026-10-24 09:00:00", "cancelled", None),
        (5, "tie", "2026-10-22 09:00:00", "cancelled", "2026-10-25 09:00:00"),
        (4, "tie", "2026-10-22 09:00:00", "assigned", "2026-10-25 09:00:00"),
        (6, "untimed", None, "assigned", "2026-10-25 09:00:00"),
        (7, "unknown", "2026-10-22 09:00:00", "assigned", "2026-10-25 09:00:00"),
        (8, "spelled", "2026-10-22 09:00:00", "Assigned", "2026-10-25 09:00:00"),
    ])
    i = Inputs(
        spark,
        raw_tasks=tasks_df(spark, [task(t, state="open") for t in ("moved", "tie", "untimed", "spelled")]),
        raw_locations=locations_df(spark, [location()]),
        responses=responses_df(spark, [response(1, fetched="2026-10-22 05:00:00", text=body(days=3, wind=70.0))]),
    )
    history = bookings.task_history(changes)
    scored = jobs.score_bookings(i, history, CUTOFFS).persist()
    got = {(r.task_id, r.as_of.timestamp(), r.scheduled_local_date, r.weather_risk_label, r.next_state) for r in scored.collect()}
    assert got == {
        ("moved", instant(CUTOFFS[0]).timestamp(), date(2026, 10, 24), "high", "assigned"),
        ("moved", instant(CUTOFFS[1]).timestamp(), date(2026, 10, 25), "high", "cancelled"),
    }
    outcomes = {(r.tasks, r.cancelled, r.moved, r.completed, r.other, r.disruption_rate) for r in bookings.label_outcomes(scored).collect()}
    assert outcomes == {(1, 1, 0, 0, 0, 1.0), (1, 0, 1, 0, 0, 1.0)}
    (row,) = bookings.cancelled_after_high_risk(scored, history).collect()
    assert (row.first_high_at.timestamp(), row.cancelled_at.timestamp()) == (instant(CUTOFFS[0]).timestamp(), utc("2026-10-24 09:00:00").timestamp())


def test_warehouse_is_replaced_as_a_whole(spark, scratch_dir):
    def publish_with(n):
        tasks_df(spark, [task(f"T{i}") for i in range(n)] * 2).write.mode("overwrite").parquet(table_path(scratch_dir, "raw_tasks"))
        return {r.object_name: (r.kind, r.rows) for r in publish.publish_warehouse(spark, scratch_dir).collect()}

    locations_df(spark, [location()]).write.parquet(table_path(scratch_dir, "raw_locations"))
    responses_df(spark, [response(1, text=body())]).write.parquet(table_path(scratch_dir, "forecast_responses"))
    publish_with(5)
    spark.sql("DROP TABLE marts.task_risk_mart")  # its folder stays, as for a session with a new catalog
    got = publish_with(3)
    assert len(got) == 11
    assert got["raw_tasks"] == ("table", 6) and got["stg_tasks"] == ("view", 3) and got["task_risk_mart"] == ("table", 3)
    other = spark.newSession()
    assert other.table("marts.risk_by_category").count() == got["risk_by_category"][1] == 1
    assert other.table("staging.stg_tasks").count() == 3
