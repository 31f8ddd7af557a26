"""Partition-replacing writes, the bucketed merge and the streaming jobs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from skyrisk.functions.time import instant_lit
from skyrisk.operators.dedup import stg_tasks
from skyrisk.plans import jobs, publish
from skyrisk.plans.merge import merge_raw_batch, merge_task_batch, read_task_table, task_bucket, upserted
from skyrisk.schemas import MART_COLUMNS, TASK_COLUMNS
from skyrisk.sources import versions as table_versions
from skyrisk.sources.tables import materialize
from skyrisk.sources.versions import read_version, versions
from skyrisk.streaming.landing import read_quarantine, stream_fetch_outcomes_hourly, stream_forecast_landing
from skyrisk.streaming.refresh import refresh_risk_stream
from skyrisk.streaming.tasks import stream_latest_tasks
from tests.conftest import sf_dir

def root():
    return sf_dir("0.01")


def as_set(df, cols=None):
    return set(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def append_batches(df, landing, n, start=0, order_col=None):
    """Append ``df`` to a landing folder in ``n`` writes, by time slices or by hash."""
    if order_col:
        micros = F.unix_micros(order_col)
        lo, hi = df.agg(F.min(micros), F.max(micros)).first()
        width = (hi - lo) // n + 1
        tag = F.floor((micros - F.lit(lo)) / F.lit(width))
    else:
        tag = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    tagged = df.withColumn("_b", tag)
    for b in range(start, n):
        tagged.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(landing)


def test_merge_equals_dedup_and_remerge_is_noop(spark, scratch_dir):
    raw = spark.read.parquet(f"{root()}/raw_tasks.parquet")
    early = F.coalesce(F.col("posted_at") < instant_lit("2026-10-10 00:00:00"), F.lit(False))
    path = os.path.join(scratch_dir, "tasks")
    merged = merge_task_batch(spark, raw.filter(early), raw.filter(~early), path)
    expected = as_set(stg_tasks(raw), TASK_COLUMNS)
    assert as_set(merged) == expected
    merge_raw_batch(spark, raw.filter(~early), path)
    assert as_set(read_task_table(spark, path), TASK_COLUMNS) == expected
    merge_raw_batch(spark, raw.filter(early), path)
    assert as_set(read_task_table(spark, path), TASK_COLUMNS) == expected
    merge_raw_batch(spark, raw.limit(0), path)
    assert as_set(read_task_table(spark, path), TASK_COLUMNS) == expected


def test_fetch_span_of_empty_batch_is_none(spark):
    from skyrisk.streaming.landing import fetch_span

    assert fetch_span(spark.createDataFrame([], "response_id long, fetched_at timestamp")) is None


def test_load_forecasts_rerun_and_reload_day(spark, scratch_dir):
    fpath, rpath = os.path.join(scratch_dir, "fc"), os.path.join(scratch_dir, "rej")
    first = as_set(publish.load_forecasts(spark, root(), fpath, rpath))
    stored = as_set(publish.read_forecast_table(spark, fpath))
    assert stored == as_set(jobs.parse_forecasts(spark, root()))
    assert as_set(publish.load_forecasts(spark, root(), fpath, rpath)) == first
    assert as_set(publish.read_forecast_table(spark, fpath)) == stored
    for r in first:
        assert r[2] + r[3] == r[1]
    other_days = {r for r in stored if str(r[3]) != "2026-10-24"}
    day = as_set(publish.reload_fetch_day(spark, root(), "2026-10-24", fpath))
    after = as_set(publish.read_forecast_table(spark, fpath))
    assert {r for r in after if str(r[3]) != "2026-10-24"} == other_days
    assert {r for r in after if str(r[3]) == "2026-10-24"} == day and day


def test_stream_latest_tasks_survives_restart(spark, scratch_dir):
    raw = spark.read.parquet(f"{root()}/raw_tasks.parquet")
    landing, table, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ckpt"))
    tagged = raw.withColumn("_b", F.pmod(F.xxhash64(*raw.columns), F.lit(5)))
    for b in range(3):
        tagged.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(landing)
    stream_latest_tasks(spark, landing, table, ckpt)
    for b in range(3, 5):
        tagged.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(landing)
    raw.filter(F.col("task_id").isNotNull()).limit(50).coalesce(1).write.mode("append").parquet(landing)
    result = stream_latest_tasks(spark, landing, table, ckpt)
    assert as_set(result) == as_set(stg_tasks(raw), TASK_COLUMNS)


def test_stream_landing_is_exactly_once(spark, scratch_dir):
    responses = spark.read.parquet(f"{root()}/forecast_responses.parquet")
    locations = spark.read.parquet(f"{root()}/raw_locations.parquet")
    landing, hist, quar, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "hist", "quar", "ckpt"))
    append_batches(responses, landing, 4, order_col="landed_at")
    stream_forecast_landing(spark, landing, locations, hist, quar, ckpt)
    responses.limit(200).coalesce(1).write.mode("append").parquet(landing)
    history = stream_forecast_landing(spark, landing, locations, hist, quar, ckpt)
    assert history.count() == jobs.parse_forecasts(spark, root()).count()
    assert as_set(history) == as_set(jobs.parse_forecasts(spark, root()))
    assert as_set(read_quarantine(spark, quar)) == as_set(jobs.rejected_responses(spark, root()))


def test_hourly_outcomes_stream(spark, scratch_dir):
    responses = spark.read.parquet(f"{root()}/forecast_responses.parquet")
    locations = spark.read.parquet(f"{root()}/raw_locations.parquet")
    landing = os.path.join(scratch_dir, "landing")
    append_batches(responses, landing, 3, order_col="landed_at")
    responses.limit(100).write.mode("append").parquet(landing)
    got = stream_fetch_outcomes_hourly(spark, landing, locations, os.path.join(scratch_dir, "o"), os.path.join(scratch_dir, "c"))
    by_outcome = {}
    for r in jobs.fetch_outcomes_by_day(spark, root()).collect():
        by_outcome[r.outcome] = by_outcome.get(r.outcome, 0) + r.responses
    streamed = {}
    for r in got.collect():
        streamed[r.outcome] = streamed.get(r.outcome, 0) + r.responses
    assert streamed == by_outcome


def test_refresh_stream_equals_full_rebuild(spark, scratch_dir):
    responses = spark.read.parquet(f"{root()}/forecast_responses.parquet")
    raw_tasks = spark.read.parquet(f"{root()}/raw_tasks.parquet")
    locations = spark.read.parquet(f"{root()}/raw_locations.parquet")
    paths = [os.path.join(scratch_dir, x) for x in ("landing", "mart", "hist", "quar", "ckpt")]
    landing = paths[0]
    ordered = responses.withColumn("_late", F.xxhash64("response_id") % 7 == 0)
    append_batches(ordered.filter(~F.col("_late")).drop("_late"), landing, 3, order_col="landed_at")
    refresh_risk_stream(spark, landing, raw_tasks, locations, *paths[1:])
    append_batches(ordered.filter(F.col("_late")).drop("_late"), landing, 2, order_col="landed_at")
    responses.limit(300).coalesce(1).write.mode("append").parquet(landing)
    final = refresh_risk_stream(spark, landing, raw_tasks, locations, *paths[1:])
    full = jobs.build_mart(jobs.Inputs(spark, root()))
    assert as_set(final, MART_COLUMNS) == as_set(full, MART_COLUMNS)
    # Tasks without a place or a work date were stored once and by no later batch.
    assert len(glob.glob(f"{paths[1]}/data/*/location_bucket=-1")) == 1
    later = "2026-10-26 00:00:00"
    again = refresh_risk_stream(spark, landing, raw_tasks, locations, *paths[1:], as_of=later)
    assert as_set(again, MART_COLUMNS) == as_set(jobs.build_mart(jobs.Inputs(spark, root()), later), MART_COLUMNS)


def test_refresh_stream_without_tasks(spark, scratch_dir):
    responses = spark.read.parquet(f"{root()}/forecast_responses.parquet")
    locations = spark.read.parquet(f"{root()}/raw_locations.parquet")
    landing, *paths = [os.path.join(scratch_dir, x) for x in ("landing", "mart", "hist", "quar", "ckpt")]
    responses.limit(50).coalesce(1).write.parquet(landing)
    nothing = spark.read.parquet(f"{root()}/raw_tasks.parquet").limit(0)
    assert refresh_risk_stream(spark, landing, nothing, locations, *paths).count() == 0


def test_unseen_ids_bounded_by_fetch_span_equals_plain_anti_join(spark, scratch_dir):
    from datetime import datetime, timezone

    from skyrisk.streaming.landing import HISTORY_SCHEMA, fetch_span, unseen_ids

    def ts(h):
        return datetime(2026, 10, 24, h, tzinfo=timezone.utc)

    store = os.path.join(scratch_dir, "store")
    # Stored rows from two earlier batches; id 4 has no fetch time.
    stored = [(1, ts(1), 0), (2, ts(5), 0), (3, ts(9), 1), (4, None, 1), (7, ts(6), 2)]
    spark.createDataFrame(
        [(i, "L1", t, None, None, None, None, None, None, b) for i, t, b in stored], HISTORY_SCHEMA
    ).write.partitionBy("landing_batch").parquet(store)
    # The batch replays 2 and 4, repeats its own earlier attempt (7, batch 2) and brings 5 and 6.
    batch = spark.createDataFrame(
        [(2, ts(5)), (4, None), (5, ts(4)), (6, ts(7)), (7, ts(6))], "response_id long, fetched_at timestamp"
    )
    span = fetch_span(batch)
    assert span is not None
    got = unseen_ids(spark, batch.select("response_id"), [(store, HISTORY_SCHEMA, "fetched_at", 1)], 2, span)
    assert sorted(r.response_id for r in got.collect()) == [5, 6, 7]


@pytest.mark.parametrize("dies_at", [1, 2])
def test_refresh_that_dies_while_writing_loses_no_rows(spark, scratch_dir, monkeypatch, dies_at):
    responses = spark.read.parquet(f"{root()}/forecast_responses.parquet")
    raw_tasks = spark.read.parquet(f"{root()}/raw_tasks.parquet")
    locations = spark.read.parquet(f"{root()}/raw_locations.parquet")
    landing, *paths = [os.path.join(scratch_dir, x) for x in ("landing", "mart", "hist", "quar", "ckpt")]
    append_batches(responses, landing, 2, order_col="landed_at")
    publish_version, calls = table_versions.publish, []

    def dying(spark, path, schema, parts):
        if path.startswith(paths[0]) and versions(spark, path):
            calls.append(path)
            if len(calls) == dies_at:  # the rows are stored, the switch never happens
                raise OSError("stopped")
        return publish_version(spark, path, schema, parts)

    monkeypatch.setattr(table_versions, "publish", dying)
    with pytest.raises(Exception):
        refresh_risk_stream(spark, landing, raw_tasks, locations, *paths)
    assert read_version(spark, paths[0]).count() == stg_tasks(raw_tasks).count()
    final = refresh_risk_stream(spark, landing, raw_tasks, locations, *paths)
    assert as_set(final, MART_COLUMNS) == as_set(jobs.build_mart(jobs.Inputs(spark, root())), MART_COLUMNS)


def test_small_stored_results_are_broadcast(spark, capsys):
    few = materialize(spark.range(10_000_000).filter("id % 1000000 = 0"))
    spark.range(10**10).join(few, "id").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_a_batch_of_tasks_moves_stored_rows_once(spark, capsys):
    raw = spark.read.parquet(f"{root()}/raw_tasks.parquet").select(*TASK_COLUMNS)
    stored = stg_tasks(raw.filter("budget < 100")).withColumn("bucket", task_bucket(F.col("task_id"))).localCheckpoint()
    merged = upserted(stored, raw, 64)
    merged.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # the batch by task, then all rows by bucket
    assert as_set(merged, TASK_COLUMNS) == as_set(stg_tasks(raw), TASK_COLUMNS)
