"""What became of booked work: task histories from state changes, and risk labels tested on them.

A task's changes follow each other by ``changed_at`` and then ``change_id``. Each holds
until the next one, so the change that holds at an instant gives the task as it stood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrisk.functions.risk import DEFAULT_MODEL, RiskModel
from skyrisk.functions.time import instant_lit
from skyrisk.operators.asof import asof_join
from skyrisk.operators.dedup import latest_per_key
from skyrisk.operators.forecasts import with_hazard
from skyrisk.operators.places import attach_locations, with_local_dates
from skyrisk.operators.scoring import with_risk
from skyrisk.operators.tasks import with_exposure
from skyrisk.schemas import WEATHER_COLUMNS


def task_history(changes: DataFrame) -> DataFrame:
    """Each change once, with ``next_state`` and ``next_at`` of the task's following change.

    Changes without a time are left out. One shuffle on task_id serves both steps.
    """
    timed = changes.filter(F.col("changed_at").isNotNull()).repartition("task_id").dropDuplicates(["task_id", "change_id"])
    following = Window.partitionBy("task_id").orderBy("changed_at", "change_id")
    return timed.select(
        "task_id", "change_id", "changed_at", "state", "scheduled_at",
        F.lead("state").over(following).alias("next_state"),
        F.lead("changed_at").over(following).alias("next_at"),
    )


def task_periods(changes: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per period in which a task kept its state and schedule, without gaps or overlaps.

    Every task starts open and unscheduled, with no ``valid_from``. Of changes at the same
    time the last one counts; a change that alters neither value starts no period. Changes
    of tasks that ``tasks`` lacks are left out. All steps share one shuffle on task_id.
    """
    of_task = Window.partitionBy("task_id")
    in_order = of_task.orderBy(F.col("valid_from").asc_nulls_first(), F.col("change_id").asc_nulls_first())
    timed = changes.filter(F.col("changed_at").isNotNull()).select(
        "task_id", "state", "scheduled_at", F.col("changed_at").alias("valid_from"), "change_id", F.lit(False).alias("start")
    )
    starts = tasks.select(
        "task_id", F.lit("open").alias("state"), F.lit(None).cast("timestamp").alias("scheduled_at"),
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("bigint").alias("change_id"), F.lit(True).alias("start"),
    )
    known = timed.unionByName(starts).withColumns({"known": F.first("start").over(in_order), "next": F.lead("valid_from").over(in_order)})
    counted = known.filter(F.col("known") & (F.col("start") | ~F.col("next").eqNullSafe(F.col("valid_from"))))
    value = F.struct("state", "scheduled_at")
    altered = counted.withColumn("before", F.lag(value).over(in_order)).filter(~value.eqNullSafe(F.col("before")))
    return altered.select(
        "task_id",
        F.row_number().over(in_order).cast("int").alias("period"),
        "state",
        "scheduled_at",
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )


def holds_at(moment: Column) -> Column:
    """Whether a row of ``task_history`` is the task's last change at or before ``moment``."""
    return (F.col("changed_at") <= moment) & (F.col("next_at").isNull() | (F.col("next_at") > moment))


def booked_at(history: DataFrame, tasks: DataFrame, cutoffs) -> DataFrame:
    """Tasks with upcoming work at each cut-off, as they stood then.

    One row per ``as_of`` and task: its category and location, the state and schedule
    that held at the cut-off, and ``next_state``, the state of its next change.
    """
    standing = (
        history.filter(F.col("state") == "assigned")
        .withColumn("as_of", F.explode(F.array(*[instant_lit(c) for c in cutoffs])))
        .filter(holds_at(F.col("as_of")) & (F.col("scheduled_at") > F.col("as_of")))
    )
    return standing.select("task_id", "as_of", "state", "scheduled_at", "next_state").join(
        tasks.select("task_id", "category", "location_id"), "task_id"
    )


def dated_bookings(history: DataFrame, tasks: DataFrame, locations: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Every booking of ``history`` with its task's place and exposure and its own local work date."""
    booked = history.filter((F.col("state") == "assigned") & F.col("scheduled_at").isNotNull())
    placed = attach_locations(booked.join(tasks.select("task_id", "category", "location_id"), "task_id"), locations)
    return with_exposure(with_local_dates(placed), model)


def with_forecast_at(dated: DataFrame, forecasts: DataFrame, at: str) -> DataFrame:
    """Adds the weather forecast for each row's place and work date that was known at its own time ``at``."""
    day = forecasts.select("location_id", F.col("forecast_date").alias("scheduled_local_date"), "fetched_at", "response_id", *WEATHER_COLUMNS)
    known = asof_join(dated, day, ["location_id", "scheduled_local_date"], at, "fetched_at", "_forecast", ties=["response_id"])
    return known.select(
        "*", F.col("_forecast.fetched_at").alias("forecast_fetched_at"), *[F.col(f"_forecast.{c}").alias(c) for c in WEATHER_COLUMNS]
    ).drop("_forecast")


def score_bookings_when_made(
    history: DataFrame, tasks: DataFrame, locations: DataFrame, forecasts: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Every booking scored with the forecast known when it was made, beside what became of it."""
    known = with_forecast_at(dated_bookings(history, tasks, locations, model), forecasts, "changed_at")
    scored = with_risk(known, F.col("changed_at"), model)
    outcome = (
        F.when(F.col("next_state").isin("completed", "cancelled"), F.col("next_state"))
        .when(F.col("next_state") == "assigned", "moved")
        .otherwise("other")
    )
    return scored.select(
        "change_id", "task_id", F.col("changed_at").alias("booked_at"), "scheduled_at", "forecast_fetched_at",
        "risk_status", "weather_risk_score", "weather_risk_label", outcome.alias("outcome"),
    )


def label_outcomes(scored: DataFrame) -> DataFrame:
    """Per cut-off and risk label: what the tasks' next changes were, and the share disrupted."""

    def became(state: str) -> Column:
        return F.count_if(F.col("next_state") == state)

    counts = scored.groupBy("as_of", "weather_risk_label").agg(
        F.count(F.lit(1)).alias("tasks"),
        became("cancelled").alias("cancelled"),
        became("assigned").alias("moved"),
        became("completed").alias("completed"),
    )
    disrupted = F.col("cancelled") + F.col("moved")
    return counts.withColumn("other", F.col("tasks") - disrupted - F.col("completed")).withColumn(
        "disruption_rate", disrupted / F.col("tasks")
    )


def cancelled_after_high_risk(scored: DataFrame, history: DataFrame) -> DataFrame:
    """Tasks cancelled at any time after the first cut-off that labelled them high risk."""
    found = ["category", "location_id", "as_of", "scheduled_at", "weather_risk_score"]
    first = (
        scored.filter(F.col("weather_risk_label") == "high")
        .groupBy("task_id")
        .agg(F.min_by(F.struct(*found), "as_of").alias("first"))
        .select("task_id", "first.*")
    )
    cancelled = history.filter(F.col("state") == "cancelled").select("task_id", "changed_at")
    return (
        first.join(cancelled, "task_id")
        .filter(F.col("changed_at") > F.col("as_of"))
        .groupBy("task_id", *found)
        .agg(F.min("changed_at").alias("cancelled_at"))
        .select(
            "task_id", "category", "location_id", F.col("as_of").alias("first_high_at"),
            "scheduled_at", "weather_risk_score", "cancelled_at",
        )
    )


def latest_observations(observations: DataFrame) -> DataFrame:
    """Of each location and day, the observation recorded last."""
    return latest_per_key(observations, ["location_id", "observed_date"], ["recorded_at", "observation_id"])


def hazard_threshold_calibration(
    history: DataFrame, tasks: DataFrame, locations: DataFrame, observations: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """How often bookings were disrupted, by exposure, weather variable and its hazard points.

    A booking counts when its next change completed, cancelled or moved it and the weather
    of its local day was observed. A variable without a value leaves it out of that variable only.
    """
    settled = history.filter(
        (F.col("state") == "assigned")
        & F.col("scheduled_at").isNotNull()
        & F.col("next_state").isin("completed", "cancelled", "assigned")
    )
    booked = settled.join(tasks.select("task_id", "category", "location_id"), "task_id")
    dated = with_exposure(with_local_dates(attach_locations(booked, locations)), model)
    observed = latest_observations(observations).select(
        "location_id", F.col("observed_date").alias("scheduled_local_date"), *WEATHER_COLUMNS
    )
    weathered = with_hazard(dated.join(observed, ["location_id", "scheduled_local_date"]), model)
    levels = F.array(
        *[F.struct(F.lit(v).alias("variable"), F.col(f"{v}_points").alias("points")) for v in ("rain", "wind", "heat", "cold")]
    )
    disrupted = F.count_if(F.col("next_state") != "completed")
    return (
        weathered.select("exposure", "next_state", F.explode(levels).alias("level"))
        .select("exposure", "next_state", "level.*")
        .filter(F.col("points").isNotNull())
        .groupBy("exposure", "variable", "points")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            disrupted.alias("disrupted"),
            (disrupted / F.count(F.lit(1))).alias("disruption_rate"),
        )
    )
