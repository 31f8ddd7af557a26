"""One better forecast from all those fetched for a day, weighed by how right they have proved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrisk.functions.time import instant_lit, utc_date
from skyrisk.operators.reports import forecast_accuracy_by_lead
from skyrisk.schemas import WEATHER_COLUMNS

#: Values that are never below zero.
NOT_NEGATIVE = ("precipitation_mm", "wind_max_kmh")


def error_growth(forecasts: DataFrame, observations: DataFrame) -> dict[str, tuple[float, float]]:
    """Per variable, the mean error of a forecast for the same day and its growth per day ahead.

    A line through the mean errors by days ahead also covers leads that no observation has
    reached yet. Without observations the error is taken to grow by half with each day.
    """
    by_lead = forecast_accuracy_by_lead(forecasts, observations)
    line = [F.regr_intercept("mean_absolute_error", "lead_days").alias("start"), F.regr_slope("mean_absolute_error", "lead_days").alias("growth")]
    found = {r["variable"]: (r["start"], r["growth"]) for r in by_lead.filter("lead_days >= 0").groupBy("variable").agg(*line).collect()}
    usual = (1.0, 0.5)
    return {c: found[c] if c in found and found[c][1] is not None and found[c][1] >= 0 else usual for c in WEATHER_COLUMNS}


def blend_forecasts(forecasts: DataFrame, observations: DataFrame, as_of) -> DataFrame:
    """Weather of each place and day after ``as_of``, blended from every forecast known by then.

    Errors of separate fetches are nearly independent, so a forecast counts by the inverse square of the
    error usual for its days ahead. Forecasts fetched and observations recorded after
    ``as_of`` are dropped first. A value is NULL only where no forecast has it.
    """
    known = forecasts.filter(F.col("fetched_at") <= instant_lit(as_of))
    errors = error_growth(known, observations.filter(F.col("recorded_at") <= instant_lit(as_of)))
    ahead = F.greatest(F.date_diff("forecast_date", "fetch_date"), F.lit(0))

    def blended(name: str) -> Column:
        start, growth = errors[name]
        error = F.greatest(F.lit(float(start)) + F.lit(float(growth)) * ahead, F.lit(max(0.1 * growth, 1e-3)))
        value = F.greatest(F.col(name), F.lit(0.0)) if name in NOT_NEGATIVE else F.col(name)
        weight = F.when(F.col(name).isNotNull(), 1 / (error * error))
        return (F.sum(value * weight) / F.sum(weight)).alias(name)

    coming = known.filter(F.col("forecast_date") > utc_date(instant_lit(as_of)))
    return coming.groupBy("location_id", "forecast_date").agg(*[blended(c) for c in WEATHER_COLUMNS])
