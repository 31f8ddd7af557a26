"""Keep the most recent version of each key.

``latest_per_key`` is a ``row_number() = 1`` filter over a window. Spark plans it as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it, so even a key
that holds a large share of all rows reaches the exchange as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrisk.schemas import TASK_COLUMNS

# Version order of task rows: newest posted_at first, then the remaining columns in
# schema order, each descending with NULLs last (strings compare by code point).
TASK_VERSION_ORDER = ["posted_at", "title", "category", "location_id", "state", "budget", "assigned_at", "scheduled_at"]


def version_order(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in columns]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The whole greatest row per key by ``order_by`` (each descending, NULLs last)."""
    w = Window.partitionBy(*keys).orderBy(*version_order(order_by))
    return df.withColumn("_version_rank", F.row_number().over(w)).filter(F.col("_version_rank") == 1).drop("_version_rank")


def stg_tasks(raw_tasks: DataFrame) -> DataFrame:
    """One row per non-NULL task_id: its most recent version, values unchanged.

    Deduplication runs before any filter, so an old 'assigned' version of a task that is
    now cancelled can never reach scoring.
    """
    tasks = raw_tasks.select(*TASK_COLUMNS).filter(F.col("task_id").isNotNull())
    return latest_per_key(tasks, ["task_id"], TASK_VERSION_ORDER)


def ranked_task_versions(raw_tasks: DataFrame) -> DataFrame:
    """Every distinct version of every task with its rank in deduplication order."""
    distinct_rows = raw_tasks.select(*TASK_COLUMNS).filter(F.col("task_id").isNotNull()).distinct()
    w = Window.partitionBy("task_id").orderBy(*version_order(TASK_VERSION_ORDER))
    return distinct_rows.withColumn("version_rank", F.row_number().over(w).cast("int"))
