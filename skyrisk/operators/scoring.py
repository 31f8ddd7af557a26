"""Risk status, score and label per task, and the task risk mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrisk.functions.risk import (
    DEFAULT_MODEL,
    STATUS_NO_FORECAST,
    STATUS_NOT_SENSITIVE,
    STATUS_NOT_UPCOMING,
    STATUS_SCORED,
    STATUS_UNKNOWN_LOCATION,
    RiskModel,
)
from skyrisk.functions.time import instant_lit
from skyrisk.operators.forecasts import attach_forecasts, with_hazard
from skyrisk.operators.places import attach_locations, with_local_dates
from skyrisk.operators.tasks import is_upcoming, with_exposure
from skyrisk.schemas import MART_COLUMNS, TASK_COLUMNS


def risk_score(hazard: Column, sensitivity: Column) -> Column:
    """Hazard points weighed by a task's sensitivity, rounded down; NULL without a hazard."""
    return F.floor(hazard * sensitivity / F.lit(100)).cast("int")


def with_risk(weathered: DataFrame, as_of, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Adds risk_status, weather_risk_score, weather_risk_label and scored_as_of.

    The first status that holds wins: not_upcoming, not_sensitive, unknown_location,
    no_forecast, scored. Missing weather is decided before any points are summed, so
    missing data never reads as low risk.
    """
    df = with_hazard(weathered, model)
    status = (
        F.when(~is_upcoming(as_of), F.lit(STATUS_NOT_UPCOMING))
        .when(F.col("sensitivity") == 0, F.lit(STATUS_NOT_SENSITIVE))
        .when(F.col("is_orphan") | F.col("timezone").isNull(), F.lit(STATUS_UNKNOWN_LOCATION))
        .when(F.col("hazard").isNull(), F.lit(STATUS_NO_FORECAST))
        .otherwise(F.lit(STATUS_SCORED))
    )
    df = df.withColumn("risk_status", status)
    score = (
        F.when(F.col("risk_status") == STATUS_NOT_SENSITIVE, F.lit(0))
        .when(F.col("risk_status") == STATUS_SCORED, risk_score(F.col("hazard"), F.col("sensitivity")))
        .cast("int")
    )
    return df.withColumns(
        {
            "weather_risk_score": score,
            "weather_risk_label": model.label(score),
            "scored_as_of": instant_lit(as_of),
        }
    )


def score_tasks(
    tasks: DataFrame, locations: DataFrame, latest: DataFrame, as_of, model: RiskModel = DEFAULT_MODEL, carry: Sequence[str] = ()
) -> DataFrame:
    """The mart: one row per deduplicated task with place, local date, weather and risk.

    ``tasks`` is ``stg_tasks`` output, ``locations`` is ``stg_locations`` output and
    ``latest`` is ``latest_forecasts(as_of)`` output. ``carry`` names further columns of
    ``tasks`` to keep.
    """
    placed = attach_locations(tasks.select(*TASK_COLUMNS, *carry), locations)
    dated = with_exposure(with_local_dates(placed), model)
    weathered = attach_forecasts(dated, latest)
    return with_risk(weathered, as_of, model).select(*MART_COLUMNS, *carry)


def reschedule_suggestions(mart: DataFrame, hazard: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """For each task at medium or high risk, the next day its location's forecast makes it low risk.

    ``hazard`` is ``location_day_hazard`` output. A location's forecast days form one short
    list, so tasks join one row each however many days lie ahead. Tasks without a better
    day keep NULL in both suggested columns.
    """
    risky = mart.filter(F.col("weather_risk_label").isin("medium", "high"))
    day = F.struct("forecast_date", "hazard")
    days = hazard.filter(F.col("hazard").isNotNull()).groupBy("location_id").agg(F.sort_array(F.collect_list(day)).alias("days"))

    def better(d: Column) -> Column:
        score = risk_score(d["hazard"], F.col("sensitivity"))
        return (d["forecast_date"] > F.col("scheduled_local_date")) & (model.label(score) == "low")

    found = risky.join(days, "location_id", "left").withColumn("day", F.get(F.filter("days", better), F.lit(0)))
    return found.select(
        "task_id",
        "location_id",
        "scheduled_local_date",
        "weather_risk_score",
        F.col("day.forecast_date").alias("suggested_date"),
        risk_score(F.col("day.hazard"), F.col("sensitivity")).alias("suggested_score"),
    )
