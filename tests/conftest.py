"""Shared fixtures: one local Spark session, the table folders and a result comparer."""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("skyrisk-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        if v.tzinfo is None:
            raise AssertionError("naive datetime in a compared result")
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _same(a, b) -> bool:
    """Equal, or doubles that rounding has put on either side of the last compared digit."""
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=0, abs_tol=1.5e-6)


def spark_rows(df) -> list[tuple]:
    """Rows of a Spark result with timestamps as aware UTC datetimes."""
    out = []
    cols = df.columns
    ts_cols = {f.name for f in df.schema.fields if f.dataType.typeName() == "timestamp"}
    # Timestamps are collected as epoch micros so the session zone cannot shift them.
    from pyspark.sql import functions as F

    sel = [F.unix_micros(F.col(c)).alias(c) if c in ts_cols else F.col(c) for c in cols]
    for r in df.select(*sel).collect():
        row = []
        for c, v in zip(cols, r):
            if c in ts_cols and v is not None:
                v = datetime.fromtimestamp(v / 1_000_000, tz=timezone.utc)
            row.append(v)
        out.append(tuple(row))
    return out


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("raw_tasks", "raw_locations", "forecast_responses", "weather_observations", "task_state_changes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    fixed = []
    for r in rows:
        fixed.append(tuple(v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) and v.tzinfo is None else v for v in r))
    return cols, fixed


def assert_same_rows(df, sql: str, root: str):
    cols, expected = duck_rows(sql, root)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows(df)), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(map(_same, g, w)), f"first difference:\n spark  {g}\n duckdb {w}"
