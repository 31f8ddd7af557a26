"""Every job that has equivalent DuckDB SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import pytest

from skyrisk.plans import equivalent_sql, jobs, publish
from tests.conftest import assert_same_rows, sf_dir

CASES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(equivalent_sql)
    if name.endswith("_SQL") and (hasattr(jobs, name[:-4].lower()) or hasattr(publish, name[:-4].lower()))
)


@pytest.mark.parametrize("folder", ["0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_equals_sql(spark, name, folder):
    root = sf_dir(folder) if folder != "odd" else sf_dir("0.01").replace("sf0.01", "odd")
    job = getattr(jobs, name, None) or getattr(publish, name)
    assert_same_rows(job(spark, root), getattr(equivalent_sql, f"{name.upper()}_SQL"), root)


def test_all_jobs_have_cases():
    assert len(CASES) >= 45
