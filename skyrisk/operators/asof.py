"""As-of join: each row with the last row of another table known at its own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyrisk.operators.joins import SPREAD_BUCKETS


def asof_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], at: str, since: str, name: str, ties: Sequence[str] = ()
) -> DataFrame:
    """``left`` with struct ``name``: of the ``right`` rows equal in ``on``, the newest by ``since`` up to ``at``.

    Both tables are merged in time order within each key, so the cost depends on their rows
    and not on the number of distinct times. Of rows with equal ``since`` the greatest by
    ``ties`` counts. Without a match, or with a NULL key or time, the struct is NULL; no
    left row is dropped or repeated. Rows that can't match are spread over all tasks.
    """
    matchable = F.col(at).isNotNull()
    for key in on:
        matchable = matchable & F.col(key).isNotNull()
    own = F.struct(*[F.col(f"`{c}`") for c in left.columns])
    spread = F.when(matchable, 0).otherwise(1 + F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(SPREAD_BUCKETS)))
    keys = [F.col(f"`{k}`").alias(f"_key{i}") for i, k in enumerate(on)]
    tie = F.struct(*[F.col(t) for t in ties]) if ties else F.struct(F.lit(0).alias("none"))
    known = right.filter(F.col(since).isNotNull()).select(
        *keys, F.lit(0).cast("bigint").alias("_spread"), F.col(since).alias("_time"), F.lit(0).alias("_side"), tie.alias("_tie"),
        F.struct(*[F.col(f"`{c}`") for c in right.columns]).alias("_right"),
    )
    asking = left.select(
        *keys, spread.cast("bigint").alias("_spread"), F.col(at).alias("_time"), F.lit(1).alias("_side"), own.alias("_left")
    )
    merged = known.unionByName(asking, allowMissingColumns=True)
    order = Window.partitionBy(*[f"_key{i}" for i in range(len(on))], "_spread").orderBy("_time", "_side", "_tie")
    newest = F.last("_right", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return merged.withColumn("_newest", newest).filter("_side = 1").select("_left.*", F.col("_newest").alias(name))
