"""Exactly-once landing of forecast responses: parsed history and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from skyrisk.functions.time import MICROS_PER_HOUR, utc_hour
from skyrisk.operators.forecasts import classify_responses, parse_forecasts, rejected_responses
from skyrisk.operators.places import stg_locations
from skyrisk.schemas import DAILY_FORECAST, FORECAST_COLUMNS, FORECAST_RESPONSES, REJECTED_RESPONSES
from skyrisk.sources.tables import materialize

BATCH_COLUMN = "landing_batch"


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])


HISTORY_SCHEMA = _with_batch(DAILY_FORECAST)
QUARANTINE_SCHEMA = _with_batch(REJECTED_RESPONSES)
OUTCOME_SCHEMA = _with_batch(
    T.StructType(
        [
            T.StructField("response_id", T.LongType()),
            T.StructField("hour", T.TimestampType()),
            T.StructField("outcome", T.StringType()),
        ]
    )
)


def read_store(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A batch-partitioned store; an empty or missing folder reads as no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def write_batch(rows: DataFrame, path: str) -> None:
    """Add a micro-batch's rows to a batch-partitioned store; a replayed batch replaces its own.

    Spark moves the batch's finished partition into place, so readers see all of it or none.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(path)


def stream_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream of raw response rows, one file per batch by default."""
    return (
        spark.readStream.schema(FORECAST_RESPONSES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def fetch_span(batch: DataFrame) -> tuple[int, int] | None:
    """Earliest and latest ``fetched_at`` of a batch as epoch microseconds (None if empty).

    Copies of a response are equal rows, so an earlier stored copy of any response in the
    batch was fetched inside this span. Two integers reach the driver.
    """
    row = batch.agg(
        F.min(F.unix_micros("fetched_at")).alias("lo"), F.max(F.unix_micros("fetched_at")).alias("hi")
    ).first()
    return None if row is None or row["lo"] is None else (row["lo"], row["hi"])


def unseen_ids(
    spark: SparkSession,
    batch_ids: DataFrame,
    stores: list[tuple[str, T.StructType, str, int]],
    batch_id: int,
    span: tuple[int, int] | None,
) -> DataFrame:
    """Response ids of this batch not yet stored by an earlier batch.

    Each store is ``(path, schema, time column, unit)``: its time column holds the
    response's ``fetched_at`` floored to ``unit`` microseconds (1 for the instant itself).
    Only stored rows inside the batch's fetch ``span`` (or with no time) can be copies,
    and that bound reaches the Parquet scan, so row groups and files outside it are
    skipped instead of scanning the store's whole history. Partitions of this batch id are
    excluded, so a replayed batch finds its own rows again.
    """
    fresh = batch_ids
    for path, schema, time_col, unit in stores:
        known = read_store(spark, path, schema).filter(F.col(BATCH_COLUMN) != batch_id)
        if span is not None:
            lo, hi = span[0] - span[0] % unit, span[1] - span[1] % unit
            t = F.col(time_col)
            in_span = (t >= F.timestamp_micros(F.lit(lo))) & (t <= F.timestamp_micros(F.lit(hi)))
            known = known.filter(in_span | t.isNull())
        fresh = fresh.join(known.select("response_id"), "response_id", "left_anti")
    return fresh


def land_forecast_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    locations: DataFrame,
    history_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Parse one landed batch and store each response it brings for the first time.

    Returns the classified new responses of the batch (checkpointed).
    """
    classified = classify_responses(batch, locations)
    fresh_ids = unseen_ids(
        spark,
        classified.select("response_id"),
        [(history_path, HISTORY_SCHEMA, "fetched_at", 1), (quarantine_path, QUARANTINE_SCHEMA, "fetched_at", 1)],
        batch_id,
        fetch_span(batch),
    )
    new = materialize(classified.join(fresh_ids, "response_id", "left_semi"))
    stamp = F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN)
    write_batch(parse_forecasts(new).select(*FORECAST_COLUMNS, stamp), history_path)
    write_batch(rejected_responses(new).select("*", stamp), quarantine_path)
    return new


def _run(query_builder, checkpoint: str) -> None:
    query: StreamingQuery = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_forecast_landing(
    spark: SparkSession,
    landing_dir: str,
    raw_locations: DataFrame,
    history_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Process every landed file not yet committed in ``checkpoint``; return the history."""
    locations = stg_locations(raw_locations)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        land_forecast_batch(spark, batch, batch_id, locations, history_path, quarantine_path)

    writer = stream_landing(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(per_batch)
    _run(writer, checkpoint)
    return read_store(spark, history_path, HISTORY_SCHEMA).select(*FORECAST_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return read_store(spark, quarantine_path, QUARANTINE_SCHEMA).drop(BATCH_COLUMN)


def stream_fetch_outcomes_hourly(
    spark: SparkSession,
    landing_dir: str,
    raw_locations: DataFrame,
    outcomes_path: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Fetch-health counts per UTC fetch hour and outcome, kept current from the stream.

    Each batch stores the (response_id, hour, outcome) of responses it sees first; the
    live counts are a grouped count over that store, so late rows count in their fetch
    hour and replayed rows once.
    """
    locations = stg_locations(raw_locations)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_responses(batch, locations)
        fresh = unseen_ids(
            spark,
            classified.select("response_id"),
            [(outcomes_path, OUTCOME_SCHEMA, "hour", MICROS_PER_HOUR)],
            batch_id,
            fetch_span(batch),
        )
        rows = classified.join(fresh, "response_id", "left_semi").select(
            "response_id",
            utc_hour("fetched_at").alias("hour"),
            F.coalesce(F.col("reason"), F.lit("ok")).alias("outcome"),
            F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN),
        )
        write_batch(materialize(rows), outcomes_path)

    writer = stream_landing(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(per_batch)
    _run(writer, checkpoint)
    return hourly_outcome_counts(read_store(spark, outcomes_path, OUTCOME_SCHEMA))


def hourly_outcome_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("hour", "outcome").agg(F.count_distinct("response_id").alias("responses"))
