"""Load-test generation, planted defects and approximate dashboards."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from skyrisk.operators import synthetic
from skyrisk.operators.dedup import stg_tasks
from skyrisk.operators.places import orphan_tasks, stg_locations
from skyrisk.schemas import TASK_COLUMNS
from tests.conftest import sf_dir


def locations(spark):
    return spark.read.parquet(f"{sf_dir('0.01')}/raw_locations.parquet")


def test_quotas_are_exact_and_output_ignores_partitioning(spark):
    clean = synthetic.generate_tasks(spark, 1000, locations(spark), "2026-10-24 06:00:00")
    counts = {r.category: r["count"] for r in clean.groupBy("category").count().collect()}
    assert counts == {c: q * 10 for c, q in zip(synthetic.CATEGORIES, synthetic.CATEGORY_QUOTAS)}
    again = synthetic.generate_tasks(spark, 1000, locations(spark).repartition(5), "2026-10-24 06:00:00")
    assert clean.exceptAll(again).count() == 0 and again.exceptAll(clean).count() == 0
    r = clean.agg(F.min("budget"), F.count_distinct("task_id"), F.count_if(F.col("location_id").isNull())).first()
    assert r[0] > 0 and r[1] == 1000 and r[2] == 0
    bad = clean.filter(F.col("state").isin("open") & F.col("scheduled_at").isNotNull()).count()
    assert bad == 0


def test_planted_duplicates_and_orphans(spark):
    locs = locations(spark)
    clean = synthetic.generate_tasks(spark, 500, locs, "2026-10-24 06:00:00")
    planted = synthetic.generate_load_test_tasks(spark, 500, locs, "2026-10-24 06:00:00")
    assert planted.count() == 500 + 500 // 37
    deduped = stg_tasks(planted)
    orphaned = synthetic.inject_orphan_locations(clean)
    assert sorted(tuple(r) for r in deduped.collect()) == sorted(tuple(r) for r in orphaned.select(*TASK_COLUMNS).collect())
    orphan_ids = {r.task_id for r in orphan_tasks(deduped, stg_locations(locs)).collect()}
    assert {f"T{n:03d}" for n in range(53, 501, 53)} <= orphan_ids


def test_injections_on_real_ids(spark):
    tasks = stg_tasks(spark.read.parquet(f"{sf_dir('0.01')}/raw_tasks.parquet"))
    dup = synthetic.inject_duplicate_versions(tasks)
    assert sorted(tuple(r) for r in stg_tasks(dup).collect()) == sorted(tuple(r) for r in tasks.collect())
    stale = dup.count() - tasks.count()
    assert stale > 0
