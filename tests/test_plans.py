"""Physical plans: no Python in scoring, no cartesian products, top-1 before the shuffle."""

from __future__ import annotations

from skyrisk.plans import jobs
from skyrisk.plans.inputs import Inputs
from tests.conftest import sf_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_is_jvm_only(spark):
    text = plan_text(jobs.build_mart(Inputs(spark, sf_dir("0.01"))))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "MapInPandas"):
        assert banned not in text


def test_dedup_limits_each_key_before_the_shuffle(spark):
    text = plan_text(jobs.stg_tasks(spark, sf_dir("0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def read_schemas(df) -> list[str]:
    return [line.split("ReadSchema: ")[1] for line in plan_text(df).split("\n") if "ReadSchema: " in line]


def test_scans_read_only_needed_columns(spark):
    assert read_schemas(jobs.duplicate_location_ids(spark, sf_dir("0.01"))) == ["struct<location_id:string>"]
    late = read_schemas(jobs.late_landed_responses(spark, sf_dir("0.01")))
    assert late and all("body" not in s for s in late)


def test_body_is_parsed_once(spark):
    text = plan_text(jobs.parse_forecasts(spark, sf_dir("0.01")))
    assert text.count("parseJson") == 1
