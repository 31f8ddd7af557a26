"""Deduplication laws and the data-quality checks on planted defects."""

from __future__ import annotations

from skyrisk.operators import quality
from skyrisk.operators.dedup import stg_tasks
from skyrisk.operators.places import orphan_tasks, stg_locations
from skyrisk.plans.publish import run_quality_checks
from skyrisk.schemas import TASK_COLUMNS
from tests.builders import location, locations_df, task, tasks_df
from tests.conftest import sf_dir


def rows(df):
    return sorted(tuple(r) for r in df.select(*TASK_COLUMNS).collect())


def test_latest_version_and_ties(spark):
    raw = tasks_df(
        spark,
        [
            task("T1", state="open", posted="2026-10-01 08:00:00"),
            task("T1", state="cancelled", posted="2026-10-01 10:23:00"),
            task("T2", title="a", posted="2026-10-02 09:00:00"),
            task("T2", title="b", posted="2026-10-02 09:00:00"),
            task("T3", posted=None, title="zzz"),
            task("T3", posted="2026-09-01 09:00:00", title="a"),
            task("T4"),
            task("T4"),
            task(None),
        ],
    )
    kept = {r.task_id: r for r in stg_tasks(raw).collect()}
    assert set(kept) == {"T1", "T2", "T3", "T4"}
    assert kept["T1"].state == "cancelled" and kept["T2"].title == "b" and kept["T3"].title == "a"


def test_dedup_is_idempotent_and_ignores_partitioning(spark):
    raw = spark.read.parquet(f"{sf_dir('0.01')}/raw_tasks.parquet")
    once = stg_tasks(raw)
    assert rows(stg_tasks(once)) == rows(once)
    assert rows(stg_tasks(raw.repartition(17))) == rows(once)
    assert stg_tasks(raw.limit(0)).count() == 0


def test_checks_find_planted_defects(spark):
    raw = tasks_df(
        spark,
        [
            task("T1"),
            task("T1", posted="2026-10-19 09:00:00"),
            task("T2", state="Assigned", category="gardening", location_id="LOC_X"),
            task("T3", state="open"),
            task("T4", state="completed", scheduled="2026-10-30 09:00:00", assigned="2026-10-25 09:00:00"),
            task("T5", budget=-1.0),
            task("T6", category="Tax Return", budget=1000.0),
            task("T7", title=None, budget=None, location_id=None),
        ],
    )
    locs = locations_df(spark, [location("L1"), location("L1"), location("L2", tz="AEST", country="UK")])
    tasks = stg_tasks(raw)
    staged = stg_locations(locs)
    assert {r.task_id: r.row_count for r in quality.duplicate_task_ids(raw).collect()} == {"T1": 2}
    assert [r.location_id for r in quality.duplicate_location_ids(locs).collect()] == ["L1"]
    assert sorted((r.task_id, r.column_name) for r in quality.missing_required_fields(tasks).collect()) == [
        ("T7", "budget"), ("T7", "location_id"), ("T7", "title")]
    bad = {(r.column_name, r.value) for r in quality.unaccepted_values(tasks, staged).collect()}
    assert bad == {("state", "Assigned"), ("category", "gardening"), ("country", "UK")}
    assert [(r.location_id, r.task_count) for r in quality.dangling_location_refs(tasks, staged).collect()] == [("LOC_X", 1)]
    assert {r.task_id for r in orphan_tasks(tasks, staged).collect()} == {"T2", "T7"}
    broken = {(r.task_id, r.rule) for r in quality.lifecycle_violations(tasks, "2026-10-24 06:00:00").collect()}
    assert ("T3", "open_with_timestamps") in broken
    assert ("T4", "completed_future_schedule") in broken and ("T4", "assigned_after_as_of") in broken
    assert {r.task_id: r.problem for r in quality.budget_out_of_range(tasks).collect()} == {"T5": "not_positive", "T6": "outside_range"}
    report = {r.check_name: (r.failures, r.passed) for r in run_quality_checks({"dups": quality.duplicate_task_ids(raw), "none": quality.duplicate_task_ids(tasks)}).collect()}
    assert report == {"dups": (1, False), "none": (0, True)}
