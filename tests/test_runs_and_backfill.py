"""The quality report, the daily run and the backfill against direct computations."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skyrisk.functions.time import DEFAULT_AS_OF, instant
from skyrisk.plans import jobs, publish
from skyrisk.plans.inputs import Inputs
from skyrisk.schemas import MART_COLUMNS
from skyrisk.sources.versions import read_version
from tests.conftest import data_root, sf_dir


def odd_root():
    return os.path.join(data_root(), "odd")


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_quality_report_counts_each_check(spark, scratch_dir):
    root = odd_root()
    report = publish.quality_report(spark, root, target=f"{scratch_dir}/report")
    got = {r["check_name"]: (r["failures"], r["passed"]) for r in report.collect()}
    checks = jobs.quality_checks(Inputs(spark, root), DEFAULT_AS_OF)
    assert set(got) == set(checks)
    assert len(got) == 10
    for name, df in checks.items():
        n = df.count()
        assert got[name] == (n, n == 0), name
    # The odd folder repeats task ids, so at least that check fails.
    assert got["duplicate_task_ids"][0] > 0


def test_daily_run_writes_what_the_parts_compute(spark, scratch_dir):
    root = odd_root()
    paths = {k: f"{scratch_dir}/{k}" for k in ("forecasts", "rejected", "mart", "report")}
    steps = publish.daily_risk_run(
        spark,
        root,
        forecast_path=paths["forecasts"],
        rejected_path=paths["rejected"],
        mart_path=paths["mart"],
        report_path=paths["report"],
    )
    counts = {r["step"]: r["rows"] for r in steps.collect()}
    assert list(counts) == ["load_forecasts", "task_risk_mart", "quality_report"]

    direct = jobs.build_mart(Inputs(spark, root), DEFAULT_AS_OF)
    written = read_version(spark, paths["mart"])
    assert counts["task_risk_mart"] == written.count() == direct.count()
    assert rows(written, MART_COLUMNS) == rows(direct, MART_COLUMNS)
    assert counts["quality_report"] == 10
    stored = read_version(spark, paths["forecasts"]).count()
    assert stored == Inputs(spark, root).forecasts.count()


def test_backfill_equals_one_scoring_run_per_cutoff(spark):
    root = sf_dir("0.001")
    inputs = Inputs(spark, root)
    cutoffs = (jobs.BACKFILL_CUTOFFS[0], jobs.BACKFILL_CUTOFFS[3], jobs.BACKFILL_CUTOFFS[-1])
    backfill = jobs.risk_backfill(inputs, cutoffs)
    cols = ["task_id", "risk_status", "weather_risk_score", "weather_risk_label"]
    tasks = inputs.tasks.count()
    for cut in cutoffs:
        at_cut = backfill.filter(F.col("as_of") == F.lit(instant(cut)))
        assert at_cut.count() == tasks
        assert rows(at_cut, cols) == rows(jobs.build_mart(inputs, cut), cols), cut


def test_backfill_job_covers_every_task_at_every_cutoff(spark):
    root = sf_dir("0.001")
    out = jobs.risk_backfill_daily(spark, root)
    tasks = Inputs(spark, root).tasks.count()
    per_cut = out.groupBy("as_of").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("task_id").alias("d")).collect()
    assert len(per_cut) == len(jobs.BACKFILL_CUTOFFS)
    assert all(r["n"] == r["d"] == tasks for r in per_cut)
