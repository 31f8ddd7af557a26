"""Positions and running totals over a whole table, without sorting it in one task.

Rows are cut into slices of their sort value. Totals per slice, a small table, give where
each slice starts; a window inside the slice gives the rest. A group that holds most of
the table is spread over as many slices as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 2048


def seeded(seed: int, *columns: str) -> Column:
    """An evenly spread value from 0 up to 1 that depends on the columns and seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def running_total(df: DataFrame, value: Column, name: str, order: str, ties: list[str], group: str | None = None, slices: int = SLICES) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over all rows before this one in its group.

    Rows stand in the order of ``order``, a number from 0 up to 1, then ``ties``. Adds
    ``name`` + ``_all``, the group's whole sum. NULL is a group of its own; without
    ``group`` the whole table is one.
    """
    own = F.lit(0) if group is None else F.col(group)
    cut = df.withColumns({"_group": F.struct(own.alias("g")), "_slice": F.floor(F.col(order) * slices).cast("int"), "_value": value})
    sums = cut.groupBy("_group", "_slice").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "_group", "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"),
        F.sum("_sum").over(Window.partitionBy("_group")).alias(f"{name}_all"),
    )
    inside = Window.partitionBy("_group", "_slice").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    placed = cut.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0))).join(starts, ["_group", "_slice"])
    return placed.withColumn(name, F.col("_start") + F.col("_inside")).drop("_group", "_slice", "_value", "_start", "_inside")
