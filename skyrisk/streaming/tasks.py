"""Maintaining the deduplicated task table from a stream of raw task files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyrisk.plans.merge import TASK_BUCKETS, merge_raw_batch, read_task_table, write_task_table
from skyrisk.schemas import RAW_TASKS, TASK_COLUMNS
from skyrisk.sources.versions import versions
from skyrisk.streaming.landing import _run


def stream_latest_tasks(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    buckets: int = TASK_BUCKETS,
) -> DataFrame:
    """Upsert every new raw task file into the bucketed table; return the table.

    A version older than the stored one never replaces it and a repeat changes nothing,
    because each merge is the same top-1 deduplication over stored and incoming rows.
    """
    if not versions(spark, table_path):
        write_task_table(spark.createDataFrame([], RAW_TASKS), table_path, buckets)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merge_raw_batch(spark, batch, table_path, buckets)

    stream = spark.readStream.schema(RAW_TASKS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    _run(stream.writeStream.foreachBatch(per_batch), checkpoint)
    return read_task_table(spark, table_path).select(*TASK_COLUMNS)
