"""Upserting raw task batches into the deduplicated task table.

The table is partitioned by a hash bucket of task_id. A batch reads and rewrites only the
buckets it touches: their stored rows and the batch's own latest versions go through the
same top-1 deduplication and become part of the table's next version. Merging the same
batch twice leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrisk.operators.dedup import TASK_VERSION_ORDER, latest_per_key, stg_tasks
from skyrisk.schemas import TASK_COLUMNS
from skyrisk.sources.versions import read_version, replace_all, replace_parts

TASK_BUCKETS = 64


def task_bucket(task_id: Column, buckets: int = TASK_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(task_id), F.lit(buckets)).cast("int")


def write_task_table(tasks: DataFrame, path: str, buckets: int = TASK_BUCKETS) -> None:
    """Replace the table at ``path`` with deduplicated ``tasks``, partitioned by bucket."""
    replace_all(tasks.select(*TASK_COLUMNS).withColumn("bucket", task_bucket(F.col("task_id"), buckets)).hint("rebalance", "bucket"), path, by="bucket")


def read_task_table(spark: SparkSession, path: str) -> DataFrame:
    return read_version(spark, path)


def upserted(stored: DataFrame, batch: DataFrame, buckets: int = TASK_BUCKETS) -> DataFrame:
    """``stored`` rows of the table with the raw rows of ``batch`` merged in, clustered by bucket.

    One shuffle by bucket serves both the deduplication and the write. Only the newest
    version of each task in the batch takes part, so a task with very many stays cheap.
    """
    incoming = stg_tasks(batch).withColumn("bucket", task_bucket(F.col("task_id"), buckets))
    return latest_per_key(stored.unionByName(incoming).repartition("bucket"), ["bucket", "task_id"], TASK_VERSION_ORDER)


def merge_raw_batch(spark: SparkSession, batch: DataFrame, path: str, buckets: int = TASK_BUCKETS) -> None:
    """Upsert raw task rows into the bucketed table at ``path``."""
    # At most ``buckets`` small integers reach the driver; they name the partitions to read.
    named = batch.filter(F.col("task_id").isNotNull())
    touched = sorted(r[0] for r in named.select(task_bucket(F.col("task_id"), buckets)).distinct().collect())
    if touched:
        replace_parts(upserted(read_version(spark, path, only={"bucket": touched}), batch, buckets), path, "bucket")


def merge_task_batch(
    spark: SparkSession, base_raw: DataFrame, batch_raw: DataFrame, path: str, buckets: int = TASK_BUCKETS
) -> DataFrame:
    """Write stg_tasks of ``base_raw`` to ``path``, merge ``batch_raw`` in; return the table."""
    write_task_table(stg_tasks(base_raw), path, buckets)
    merge_raw_batch(spark, batch_raw, path, buckets)
    return read_task_table(spark, path).select(*TASK_COLUMNS)
