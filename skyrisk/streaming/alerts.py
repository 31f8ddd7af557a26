"""Alerts for places that have gone too long without a usable forecast, from landed responses.

A place's forecast age is counted from the newest ``fetched_at`` that has landed for it.
The latest landing of any response is the stream's clock, so an alert opens while its own
place stays silent. Each micro-batch stores where every place stands, under the batch's
own number, and the alerts it closes: a batch repeated after a stop starts from the batch
before and stores the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrisk.functions.time import MICROS_PER_HOUR
from skyrisk.operators.forecasts import classify_responses
from skyrisk.operators.places import stg_locations
from skyrisk.sources.tables import materialize
from skyrisk.streaming.landing import BATCH_COLUMN, _run, read_store, stream_landing, write_batch

#: ``due_at`` is when the place's alert opens unless a usable forecast lands by then; ``late`` says
#: that the first response was too old already, so the alert opened with its landing.
STANDING = f"location_id string, newest timestamp, due_at timestamp, last_fetched_at timestamp, late boolean, clock timestamp, {BATCH_COLUMN} bigint"
CLOSED = f"location_id string, opened_at timestamp, closed_at timestamp, last_fetched_at timestamp, {BATCH_COLUMN} bigint"


def hours_after(moment: Column, hours: float) -> Column:
    return F.timestamp_micros(F.unix_micros(moment) + F.lit(int(hours * MICROS_PER_HOUR)))


def turning_points(standing: DataFrame, landed: DataFrame, max_age_hours: float) -> DataFrame:
    """Moments at which a place's alert is put off: its standing before, and each landing that leaves it fresh.

    ``landed`` has ``location_id``, ``landed_at`` and ``fetched_at`` of usable responses. A
    place's first landing counts even if it is too old. ``next_at`` is the next such landing.
    """
    before = standing.select("location_id", F.lit(None).cast("timestamp").alias("landed_at"), "newest", "due_at", "last_fetched_at", "late")
    events = landed.groupBy("location_id", "landed_at").agg(F.max("fetched_at").alias("newest"))
    order = Window.partitionBy("location_id").orderBy(F.col("landed_at").asc_nulls_first())
    every = before.unionByName(events, allowMissingColumns=True).withColumns(
        {"newest": F.max("newest").over(order), "_first": F.row_number().over(order) == 1}
    )
    expires = hours_after(F.col("newest"), max_age_hours)
    fresh = F.col("landed_at") <= expires
    new = F.col("landed_at").isNotNull()
    points = every.withColumn("_newest_now", F.max("newest").over(Window.partitionBy("location_id"))).filter(~new | fresh | F.col("_first"))
    return points.select(
        "location_id",
        F.col("_newest_now").alias("newest"),
        F.when(~new, F.col("due_at")).when(fresh, expires).otherwise(F.col("landed_at")).alias("due_at"),
        F.when(~new, F.col("last_fetched_at")).otherwise(F.col("newest")).alias("last_fetched_at"),
        F.when(~new, F.col("late")).otherwise(~fresh).alias("late"),
        F.lead("landed_at").over(order).alias("next_at"),
    )


def stream_stale_forecast_alerts(
    spark: SparkSession,
    landing_dir: str,
    raw_locations: DataFrame,
    standing_path: str,
    closed_path: str,
    checkpoint: str,
    max_age_hours: float = 30,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Process all landed files not yet committed; return every alert so far, open ones with NULL ``closed_at``.

    Files must land in the order of ``landed_at``; within a batch rows may have any order.
    ``last_fetched_at`` is the newest fetch that had landed when the alert opened.
    """
    locations = materialize(stg_locations(raw_locations))

    def standing_after(batch_id: int) -> DataFrame:
        return read_store(spark, standing_path, STANDING).filter(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("landed_at").alias("clock")).first()["clock"]
        if latest is None:
            write_batch(standing_after(batch_id - 1).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), standing_path)
            return
        usable = classify_responses(batch, locations).filter(F.col("reason").isNull())
        points = materialize(turning_points(standing_after(batch_id - 1), usable, max_age_hours))
        stamp = F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN)
        closed = points.filter(F.col("next_at") > F.col("due_at"))
        write_batch(closed.select("location_id", F.col("due_at").alias("opened_at"), F.col("next_at").alias("closed_at"), "last_fetched_at", stamp), closed_path)
        now = points.filter(F.col("next_at").isNull())
        write_batch(now.select("location_id", "newest", "due_at", "last_fetched_at", "late", F.lit(latest).alias("clock"), stamp), standing_path)

    _run(stream_landing(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(per_batch), checkpoint)
    last = read_store(spark, standing_path, STANDING).agg(F.max(BATCH_COLUMN)).first()[0]
    standing = standing_after(-1 if last is None else last)
    still_open = standing.filter(F.col("late") | (F.col("due_at") < F.col("clock")))
    closed = read_store(spark, closed_path, CLOSED).drop(BATCH_COLUMN)
    return closed.unionByName(still_open.select("location_id", F.col("due_at").alias("opened_at"), "last_fetched_at"), allowMissingColumns=True)
