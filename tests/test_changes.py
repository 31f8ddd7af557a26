"""Task histories, as-of joins, disruption predictions and the mart kept from state changes."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from skyrisk.functions.time import instant_lit
from skyrisk.operators.asof import asof_join
from skyrisk.operators.bookings import task_history, task_periods
from skyrisk.operators.dedup import latest_per_key
from skyrisk.operators.disruption import predict_disruption
from skyrisk.plans import jobs, publish
from skyrisk.plans.inputs import Inputs
from skyrisk.schemas import MART_COLUMNS, TASK_COLUMNS
from skyrisk.sources import versions
from skyrisk.streaming.changes import STATE_CHANGES, stream_task_changes
from tests.builders import task, tasks_df, utc
from tests.conftest import sf_dir
from tests.test_incremental import append_batches, as_set

AS_OF = "2026-10-28 06:00:00"


def test_asof_join_equals_brute_force(spark):
    pick = random.Random(5)
    left = [(i, pick.choice(["a", "b", None]), pick.choice([None, *range(12)])) for i in range(80)]
    right = [(pick.choice(["a", "b", None]), pick.choice([None, *range(12)]), i) for i in range(40)]
    l, r = spark.createDataFrame(left, "id int, k string, t int"), spark.createDataFrame(right, "k string, t int, v int")
    got = {x["id"]: x["found"] and x["found"]["v"] for x in asof_join(l, r, ["k"], "t", "t", "found", ties=["v"]).collect()}
    want = {}
    for i, k, t in left:
        known = [(rt, v) for rk, rt, v in right if k is not None and rk == k and None not in (t, rt) and rt <= t]
        want[i] = max(known)[1] if known else None
    assert got == want and len(set(got.values())) > 10
    assert asof_join(l, r.limit(0), ["k"], "t", "t", "found").filter("found is null").count() == 80


def changes_df(spark, rows):
    """Rows (change_id, task_id, changed_at, state, scheduled_at), made up for the test."""
    return spark.createDataFrame([(c, t, at and utc(at), s, w and utc(w)) for c, t, at, s, w in rows], STATE_CHANGES)


def test_periods_have_no_gaps_and_merge_equal_values(spark):
    day = "2026-10-{} 09:00:00".format
    changes = changes_df(spark, [
        (1, "T1", day(10), "assigned", day(20)), (1, "T1", day(10), "assigned", day(20)),
        (2, "T1", day(11), "assigned", day(20)),  # alters nothing
        (4, "T1", day(12), "done", None), (3, "T1", day(12), "cancelled", day(20)),  # at one time: the greater id counts
        (5, "T1", None, "completed", None), (6, "GONE", day(12), "assigned", None),
        (7, "T2", day(10), "open", None),  # as it was
        (8, "T3", day(10), None, None),
    ])
    got = sorted(tuple(r) for r in task_periods(changes, tasks_df(spark, [task(f"T{i}") for i in (1, 2, 3, 4)])).withColumns(
        {c: F.date_format(F.to_utc_timestamp(c, "America/Los_Angeles"), "dd") for c in ("scheduled_at", "valid_from", "valid_to")}).collect())
    assert got == [
        ("T1", 1, "open", None, None, "10"), ("T1", 2, "assigned", "20", "10", "12"), ("T1", 3, "done", None, "12", None),
        ("T2", 1, "open", None, None, None),
        ("T3", 1, "open", None, None, "10"), ("T3", 2, None, None, "10", None),
        ("T4", 1, "open", None, None, None),  # without changes
    ]


@pytest.mark.parametrize("folder", ["0.001", "odd"])
def test_bookings_are_scored_as_at_their_own_time(spark, folder):
    root = sf_dir("0.001").replace("sf0.001", "odd") if folder == "odd" else sf_dir(folder)
    i = Inputs(spark, root)
    scored = {r["change_id"]: r for r in jobs.score_bookings_when_made(spark, root).collect()}
    history = task_history(spark.read.parquet(f"{root}/task_state_changes.parquet"))
    booked = history.filter("state = 'assigned' and scheduled_at is not null").join(i.tasks.select("task_id"), "task_id")
    assert set(scored) == {r["change_id"] for r in booked.select("change_id").collect()}
    some = sorted(r["booked_at"] for r in scored.values() if r["risk_status"] == "scored")[::40][:3]
    for moment in some:  # one mart per moment, by the rules for the whole table
        at = booked.filter(F.col("changed_at") == F.lit(moment)).select("task_id", "change_id", "state", "scheduled_at")
        mart = jobs.build_mart(Inputs(spark, root, raw_tasks=i.tasks.drop("state", "scheduled_at").join(at, "task_id").select(*TASK_COLUMNS)), moment)
        for r in mart.join(at.select("task_id", "change_id"), "task_id").collect():
            mine = scored[r["change_id"]]
            assert (mine["risk_status"], mine["weather_risk_score"]) == (r["risk_status"], r["weather_risk_score"])


def test_disruption_is_ranked_well_and_only_from_the_past(spark):
    root, as_of = sf_dir("0.01"), "2026-11-01 06:00:00"
    i = Inputs(spark, root)
    changes = spark.read.parquet(f"{root}/task_state_changes.parquet")
    found = {r["task_id"]: r["disruption_probability"] for r in jobs.predict_disruption(spark, root).collect()}
    became = {r["task_id"]: r["next_state"] for r in task_history(changes).filter(
        (F.col("changed_at") <= instant_lit(as_of)) & (F.col("next_at") > instant_lit(as_of))).collect()}
    bad = [p for t, p in found.items() if became.get(t) in ("cancelled", "assigned")]
    good = [p for t, p in found.items() if became.get(t) == "completed"]
    wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    assert len(bad) > 50 and wins / len(bad) / len(good) >= 0.65
    before = changes.filter(F.col("changed_at") <= instant_lit(as_of))
    again = predict_disruption(before, i.tasks, i.locations, i.forecasts, as_of)
    assert {r["task_id"]: r["disruption_probability"] for r in again.collect()} == pytest.approx(found, abs=1e-9)
    nothing = predict_disruption(changes.limit(0), i.tasks, i.locations, i.forecasts, as_of)
    assert nothing.count() == 0


def test_changes_keep_the_mart_equal_to_a_rebuild(spark, scratch_dir, monkeypatch):
    root = sf_dir("0.001")
    i, changes = Inputs(spark, root), spark.read.parquet(f"{root}/task_state_changes.parquet")
    landing, mart, checkpoint = [os.path.join(scratch_dir, x) for x in ("landing", "mart", "checkpoint")]
    append_batches(changes, landing, 4)
    store, calls = versions.publish, []

    def dying(*args):
        calls.append(args)
        if len(calls) == 3:  # the second batch has stored its rows when the run dies
            raise OSError("stopped")
        return store(*args)

    monkeypatch.setattr(versions, "publish", dying)
    with pytest.raises(Exception):
        stream_task_changes(spark, landing, i, mart, checkpoint, AS_OF)
    changes.limit(40).coalesce(1).write.mode("append").parquet(landing)
    final = stream_task_changes(spark, landing, i, mart, checkpoint, AS_OF)

    last = latest_per_key(changes.filter(F.col("changed_at") <= instant_lit(AS_OF)), ["task_id"], ["changed_at", "change_id"])
    new = last.select("task_id", F.struct("state", "scheduled_at").alias("n"))
    changed = i.tasks.join(new, "task_id", "left").withColumns(
        {c: F.when(F.col("n").isNotNull(), F.col(f"n.{c}")).otherwise(F.col(c)) for c in ("state", "scheduled_at")})
    rebuilt = jobs.build_mart(Inputs(spark, root, raw_tasks=changed.select(*TASK_COLUMNS)), AS_OF)
    assert as_set(final, MART_COLUMNS) == as_set(rebuilt, MART_COLUMNS)


def test_history_table_is_replaced(spark, scratch_dir):
    target = os.path.join(scratch_dir, "history")
    first = as_set(publish.task_history(spark, sf_dir("0.001"), target))
    assert as_set(publish.task_history(spark, sf_dir("0.001"), target)) == first


def test_marts_of_several_cutoffs_equal_single_ones(spark):
    i, cutoffs = Inputs(spark, sf_dir("0.001")), ["2026-10-19 06:00:00", "2026-10-24 06:00:00"]
    for cutoff, mart in zip(cutoffs, jobs.marts_at(i, cutoffs)):
        assert as_set(mart, MART_COLUMNS) == as_set(jobs.build_mart(i, cutoff), MART_COLUMNS)
