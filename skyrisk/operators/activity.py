"""How many tasks changed in a day, a week or four weeks, from one stored summary per day.

A day's summary is a HyperLogLog sketch of its task ids. Sketches of several days merge
into one that counts each task once, so longer spans never need the changes again. A
change that arrives twice alters nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrisk.functions.time import utc_date
from skyrisk.sources.tables import write_partitions
from skyrisk.sources.versions import read_version, replace_all, versions

#: A sketch has 2 ** PRECISION registers of a byte each; counts are then within about 1 %.
PRECISION = 14
SPANS = (1, 7, 28)


def daily_sketches(changes: DataFrame) -> DataFrame:
    """``day`` (UTC) and ``tasks``, a sketch of the ids of the tasks that changed that day."""
    dated = changes.filter(F.col("changed_at").isNotNull())
    return dated.groupBy(utc_date("changed_at").alias("day")).agg(F.hll_sketch_agg(F.xxhash64("task_id"), PRECISION).alias("tasks"))


def build_daily_activity(changes: DataFrame, path: str) -> DataFrame:
    """Store the daily summaries of ``changes`` at ``path`` in place of any that are there; return them."""
    return replace_all(daily_sketches(changes), path, by="day")


def add_daily_activity(changes: DataFrame, path: str) -> DataFrame:
    """Merge changes into the daily summaries at ``path``; return all of them.

    Only the days that ``changes`` touches are read and replaced, in one step. Adding the same
    changes again leaves every count as it was.
    """
    spark, new = changes.sparkSession, daily_sketches(changes)
    if versions(spark, path):
        days = [r["day"] for r in changes.select(utc_date("changed_at").alias("day")).dropna().distinct().collect()]
        new = read_version(spark, path, only={"day": days}).unionByName(new).groupBy("day").agg(F.hll_union_agg("tasks").alias("tasks"))
    write_partitions(new, path, "day")
    return read_version(spark, path)


def rolling_activity(daily: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """For each stored day, the tasks that changed in the spans of days that end with it.

    Days without changes have no row and still take up their place in a span.
    """
    offsets = F.explode(F.array(*[F.lit(i) for i in range(max(spans))]))
    reached = daily.select("day", "tasks", offsets.alias("age")).select(F.date_add("day", F.col("age")).alias("day"), "tasks", "age")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("tasks")))).alias(f"tasks_{n}d") for n in spans]
    # Every day reaches itself, so days of age 0 mark the ones to return.
    return reached.groupBy("day").agg(F.min("age").alias("newest"), *counts).filter("newest = 0").drop("newest")
