"""Keeping the task risk mart current from a stream of task state changes.

The mart is partitioned by a hash bucket of task_id. Beside its own columns each row holds
the time and id of the change that it reflects, so a change counts only if it is newer,
whatever order changes arrive in. A micro-batch reads and replaces only the buckets of the
tasks it changes, in one step: a run that dies is repeated from the checkpoint and finds
either the old rows or its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrisk.functions.risk import DEFAULT_MODEL, RiskModel
from skyrisk.functions.time import instant_lit
from skyrisk.operators.dedup import latest_per_key
from skyrisk.operators.scoring import score_tasks
from skyrisk.plans.inputs import Inputs
from skyrisk.plans.merge import TASK_BUCKETS, task_bucket
from skyrisk.schemas import MART_COLUMNS, TASK_COLUMNS
from skyrisk.sources.tables import materialize
from skyrisk.sources.versions import read_version, replace_all, replace_parts
from skyrisk.streaming.landing import _run
from skyrisk.streaming.refresh import _scored_for

STATE_CHANGES = "change_id bigint, task_id string, changed_at timestamp, state string, scheduled_at timestamp"
LAST_CHANGE = ["changed_at", "change_id"]


def stream_task_changes(
    spark: SparkSession,
    landing_dir: str,
    inputs: Inputs,
    mart_path: str,
    checkpoint: str,
    as_of,
    model: RiskModel = DEFAULT_MODEL,
    max_files_per_trigger: int = 1,
    buckets: int = TASK_BUCKETS,
) -> DataFrame:
    """Apply all landed state changes not yet committed; return the mart.

    Each task gets the state and schedule of its last change at or before ``as_of``. Later
    changes, changes without a time and those of unknown tasks have no effect. A mart that
    doesn't exist yet, or was scored for another ``as_of``, is first built from ``inputs``;
    for another ``as_of`` also start a new checkpoint, so that all changes are read again.
    """
    latest = materialize(inputs.latest(as_of))
    locations = materialize(inputs.locations)

    def in_buckets(rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", task_bucket(F.col("task_id"), buckets)).hint("rebalance", "bucket")

    if not _scored_for(spark, mart_path, as_of):
        unchanged = {"changed_at": F.lit(None).cast("timestamp"), "change_id": F.lit(None).cast("bigint")}
        replace_all(in_buckets(score_tasks(inputs.tasks, locations, latest, as_of, model).withColumns(unchanged)), mart_path, by="bucket")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        effective = batch.filter(F.col("task_id").isNotNull() & (F.col("changed_at") <= instant_lit(as_of)))
        bucket = task_bucket(F.col("task_id"), buckets)
        touched = {"bucket": sorted(r[0] for r in effective.select(bucket).distinct().collect())}
        if not touched["bucket"]:
            return
        last = latest_per_key(effective, ["task_id"], LAST_CHANGE)
        change = last.select(bucket.alias("bucket"), "task_id", F.struct(*LAST_CHANGE, "state", "scheduled_at").alias("_new"))
        # Tasks and changes meet in one shuffle by bucket; a stored task always has ``scored_as_of``.
        together = read_version(spark, mart_path, only=touched).unionByName(change, allowMissingColumns=True).repartition("bucket")
        told = together.withColumn("_new", F.max("_new").over(Window.partitionBy("bucket", "task_id"))).filter(F.col("scored_as_of").isNotNull())
        newer = F.col("changed_at").isNull() | (F.struct("_new.changed_at", "_new.change_id") > F.struct(*LAST_CHANGE))
        told = materialize(told.withColumn("_changes", F.col("_new").isNotNull() & newer))
        changed = told.filter("_changes").withColumns({c: F.col(f"_new.{c}") for c in (*LAST_CHANGE, "state", "scheduled_at")})
        rescored = score_tasks(changed.select(*TASK_COLUMNS, *LAST_CHANGE), locations, latest, as_of, model, carry=LAST_CHANGE)
        kept = told.filter(~F.col("_changes")).drop("_new", "_changes")
        replace_parts(kept.unionByName(in_buckets(rescored)), mart_path, "bucket")

    stream = spark.readStream.schema(STATE_CHANGES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    _run(stream.writeStream.foreachBatch(per_batch), checkpoint)
    return read_version(spark, mart_path).select(*MART_COLUMNS)
