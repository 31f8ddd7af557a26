"""Equi-join helpers that keep NULL keys from piling into one shuffle partition.

A NULL join key never matches, yet hash partitioning sends every such row to the same
reducer. Many tasks have no schedule (and so no local date) or no location, so the
left side gets an extra ``_spread`` key: 0 for rows that can match, and a hash bucket of
a row id for rows that cannot. The right side always carries 0, so matching is exact
and unmatched rows are spread over all reducers. A broadcast join ignores the spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD_BUCKETS = 1024


def left_join_spread(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    row_id: str,
) -> DataFrame:
    """``left LEFT JOIN right`` on pairwise-equal keys; right key columns are dropped.

    ``right`` must be unique on ``right_keys`` for the result to keep one row per
    left row.
    """
    any_null = F.lit(False)
    for k in left_keys:
        any_null = any_null | F.col(k).isNull()
    lhs = left.withColumn(
        "_spread",
        F.when(any_null, F.lit(1) + F.pmod(F.xxhash64(F.col(row_id)), F.lit(SPREAD_BUCKETS))).otherwise(F.lit(0)),
    )
    renamed = {k: f"_rk_{i}" for i, k in enumerate(right_keys)}
    rhs = right.withColumnsRenamed(renamed).withColumn("_rspread", F.lit(0))
    cond = [F.col(lk) == F.col(renamed[rk]) for lk, rk in zip(left_keys, right_keys)]
    cond.append(F.col("_spread") == F.col("_rspread"))
    joined = lhs.join(rhs, cond, "left")
    return joined.drop("_spread", "_rspread", *renamed.values())
