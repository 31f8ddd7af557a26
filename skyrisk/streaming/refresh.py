"""Keeping the task risk mart current from a stream of landed forecast responses.

Two tables are partitioned by a hash bucket of location_id: the latest forecast of each
location and day, and the mart. Both start as a full build over the forecast history present
at start-up. Tasks without a place or a work date stand in a bucket of their own, which no
forecast ever touches. For each micro-batch:

1. its responses are landed once into the history and quarantine (``landing``);
2. its forecasts are merged into the latest ones, where a late, older forecast never
   displaces a newer one; the locations it has forecasts for are the affected ones;
3. the buckets of these locations are read, tasks there get the weather now forecast for their
   day and are rescored, and all other rows go back unchanged. Other buckets are neither read
   nor written. Tasks and forecasts meet in one shuffle by bucket, which also serves the write.

So a batch reads the same amount however long the history has grown, and each table moves
to its next version in one step: a run that dies anywhere is repeated from the checkpoint
and loses no rows. Task or location changes need a full rebuild (a fresh mart folder).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrisk.functions.risk import DEFAULT_MODEL, RiskModel
from skyrisk.functions.time import DEFAULT_AS_OF, instant, instant_lit
from skyrisk.operators.dedup import latest_per_key, stg_tasks
from skyrisk.operators.forecasts import latest_forecasts, parse_forecasts
from skyrisk.operators.places import stg_locations
from skyrisk.operators.scoring import score_tasks, with_risk
from skyrisk.schemas import FORECAST_COLUMNS, MART_COLUMNS, WEATHER_COLUMNS
from skyrisk.sources.tables import materialize
from skyrisk.sources.versions import read_version, replace_all, replace_parts, versions
from skyrisk.streaming.landing import HISTORY_SCHEMA, _run, land_forecast_batch, read_store, stream_landing

MART_BUCKETS = 64
BUCKET = "location_bucket"
#: The bucket of tasks that no forecast can reach.
UNREACHED = -1
RISK_COLUMNS = ["risk_status", "weather_risk_score", "weather_risk_label", "scored_as_of"]


def location_bucket(location_id: Column, buckets: int = MART_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(location_id, F.lit(""))), F.lit(buckets)).cast("int")


def _bucketed(df: DataFrame, buckets: int) -> DataFrame:
    """Rows with their bucket, clustered by it: few files per bucket, more where a hot location bloats it."""
    return df.withColumn(BUCKET, location_bucket(F.col("location_id"), buckets)).hint("rebalance", BUCKET)


def _store_mart(mart: DataFrame, path: str, buckets: int) -> None:
    """Store a whole mart by bucket; only tasks that a forecast can reach are moved to their bucket's rows."""
    reached = F.col("location_id").isNotNull() & F.col("scheduled_local_date").isNotNull()
    others = mart.filter(~reached).withColumn(BUCKET, F.lit(UNREACHED))
    replace_all(_bucketed(mart.filter(reached), buckets).unionByName(others), path, by=BUCKET)


def with_new_weather(mart: DataFrame, fresh: DataFrame, as_of, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """``mart`` rows with the weather that ``fresh`` forecasts for their place and day, rescored; others as they are.

    Both have the bucket column. ``fresh`` has one row per location and ``forecast_date``.
    """
    weather = fresh.select(BUCKET, "location_id", F.col("forecast_date").alias("scheduled_local_date"), F.struct(*WEATHER_COLUMNS).alias("_fresh"))
    of_day = Window.partitionBy(BUCKET, "location_id", "scheduled_local_date")
    together = mart.unionByName(weather, allowMissingColumns=True).repartition(BUCKET)
    rows = together.withColumn("_fresh", F.max("_fresh").over(of_day)).filter(F.col("task_id").isNotNull())
    same = F.col("_fresh").isNull()
    told = rows.withColumns({c: F.when(same, F.col(c)).otherwise(F.col(f"_fresh.{c}")) for c in WEATHER_COLUMNS})
    rescored = with_risk(told.withColumn("_before", F.struct(*RISK_COLUMNS)), as_of, model)
    return rescored.withColumns({c: F.when(same, F.col(f"_before.{c}")).otherwise(F.col(c)) for c in RISK_COLUMNS}).select(*mart.columns)


def _scored_for(spark: SparkSession, path: str, as_of) -> bool:
    """Whether the stored mart exists and was scored for ``as_of``; an empty one is rebuilt."""
    if not versions(spark, path):
        return False
    same = read_version(spark, path).select(F.col("scored_as_of") == instant_lit(as_of)).first()
    return same is not None and bool(same[0])


def refresh_risk_stream(
    spark: SparkSession,
    landing_dir: str,
    raw_tasks: DataFrame,
    raw_locations: DataFrame,
    mart_path: str,
    history_path: str,
    quarantine_path: str,
    checkpoint: str,
    as_of=DEFAULT_AS_OF,
    model: RiskModel = DEFAULT_MODEL,
    max_files_per_trigger: int = 1,
    buckets: int = MART_BUCKETS,
) -> DataFrame:
    """Run the refresh over all landed files not yet committed; return the final mart.

    A mart stored for another ``as_of`` is first rebuilt from the stored forecasts. The
    latest forecasts are kept beside the mart, in a folder of their own per ``as_of``.
    """
    latest_path = f"{mart_path.rstrip('/')}-forecasts/{instant(as_of):%Y%m%dT%H%M%S}"
    locations = materialize(stg_locations(raw_locations))

    if not _scored_for(spark, mart_path, as_of):
        history = read_store(spark, history_path, HISTORY_SCHEMA).select(*FORECAST_COLUMNS)
        latest = replace_all(_bucketed(latest_forecasts(history, as_of), buckets), latest_path, by=BUCKET)
        _store_mart(score_tasks(stg_tasks(raw_tasks), locations, latest, as_of, model), mart_path, buckets)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = land_forecast_batch(spark, batch, batch_id, locations, history_path, quarantine_path)
        known = parse_forecasts(new).filter(F.col("fetched_at") <= instant_lit(as_of)).select(*FORECAST_COLUMNS)
        known = materialize(known.withColumn(BUCKET, location_bucket(F.col("location_id"), buckets)))
        # At most ``buckets`` small integers reach the driver; they name the partitions to read.
        touched = {BUCKET: sorted(r[0] for r in known.select(BUCKET).distinct().collect())}
        if not touched[BUCKET]:
            return
        competing = read_version(spark, latest_path, only=touched).unionByName(known)
        newest = latest_per_key(competing, ["location_id", "forecast_date"], ["fetched_at", "response_id"])
        replace_parts(newest.hint("rebalance", BUCKET), latest_path, BUCKET)

        affected = known.select("location_id").distinct()
        fresh = read_version(spark, latest_path, only=touched).join(affected, "location_id", "left_semi")
        replace_parts(with_new_weather(read_version(spark, mart_path, only=touched), fresh, as_of, model), mart_path, BUCKET)

    writer = stream_landing(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(per_batch)
    _run(writer, checkpoint)
    return read_version(spark, mart_path).select(*MART_COLUMNS)
