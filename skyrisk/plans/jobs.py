"""Read-only jobs over a table folder: staging, checks, forecasts and risk reports.

Every job takes ``(spark, root)`` plus keyword parameters, reads the raw tables of
``root`` and returns a lazy DataFrame over all of their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrisk.functions.risk import DEFAULT_MODEL, RiskModel
from skyrisk.functions.time import DEFAULT_AS_OF, instant, instant_lit
from skyrisk.operators import approx, blending, bookings, dedup, disruption, forecasts, nearby, places, quality, reports, scoring, synthetic, tasks
from skyrisk.operators.scoring import score_tasks, with_risk
from skyrisk.operators.forecasts import attach_forecasts as _attach_forecasts
from skyrisk.operators.joins import left_join_spread
from skyrisk.plans.inputs import Inputs
from skyrisk.schemas import MART_COLUMNS, TASK_COLUMNS, WEATHER_COLUMNS
from skyrisk.sources.tables import materialize, read_table


def build_mart(inputs: Inputs, as_of=DEFAULT_AS_OF, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """The task risk mart as one lazy plan (not written)."""
    return score_tasks(inputs.tasks, inputs.locations, inputs.latest(as_of), as_of, model)


def marts_at(inputs: Inputs, cutoffs: Sequence, model: RiskModel = DEFAULT_MODEL) -> list[DataFrame]:
    """``build_mart`` for each of a few cut-offs, where tasks are placed and meet their forecasts only once.

    Each task keeps the weather forecast for its place and day at every cut-off, in a short list.
    """
    at = F.explode(F.array(*[F.struct(F.lit(n).alias("cutoff"), instant_lit(c).alias("as_of")) for n, c in enumerate(cutoffs)]))
    by_then = inputs.forecasts.withColumn("_at", at).filter(F.col("fetched_at") <= F.col("_at.as_of"))
    newest = F.max(F.struct("fetched_at", "response_id", *WEATHER_COLUMNS)).alias("newest")
    latest = by_then.groupBy("location_id", "forecast_date", "_at.cutoff").agg(newest)
    weather = F.struct("cutoff", *[f"newest.{c}" for c in WEATHER_COLUMNS])
    days = latest.groupBy("location_id", "forecast_date").agg(F.collect_list(weather).alias("_weather"))
    placed = places.with_local_dates(places.attach_locations(inputs.tasks.select(*TASK_COLUMNS), inputs.locations))
    keys = ["location_id", "forecast_date"]
    told = materialize(left_join_spread(tasks.with_exposure(placed, model), days, ["location_id", "scheduled_local_date"], keys, row_id="task_id"))

    def mart(number: int) -> DataFrame:
        then = F.get(F.filter("_weather", lambda w: w["cutoff"] == number), F.lit(0))
        weathered = told.withColumn("_then", then).select("*", *[F.col(f"_then.{c}").alias(c) for c in WEATHER_COLUMNS])
        return scoring.with_risk(weathered, cutoffs[number], model).select(*MART_COLUMNS)

    return [mart(n) for n in range(len(cutoffs))]


# -- staging ---------------------------------------------------------------------------


def stg_tasks(spark: SparkSession, root: str) -> DataFrame:
    """The most recent version of each task id, values unchanged."""
    return Inputs(spark, root).tasks


def stg_locations(spark: SparkSession, root: str) -> DataFrame:
    """The six location columns with invalid zone names set to NULL."""
    return Inputs(spark, root).locations


def upcoming_tasks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return tasks.upcoming_tasks(Inputs(spark, root).tasks, as_of)


def task_exposure(spark: SparkSession, root: str, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    return tasks.task_exposure(Inputs(spark, root).tasks, model)


def task_local_dates(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return places.task_local_dates(i.tasks, i.locations)


def attach_locations(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return places.attach_locations(i.tasks.select(*TASK_COLUMNS), i.locations)


def orphan_tasks(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return places.orphan_tasks(i.tasks, i.locations)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return quality.load_audit(i.raw_tasks, i.tasks)


def duplicate_task_versions(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_task_versions(dedup.ranked_task_versions(Inputs(spark, root).raw_tasks))


def superseded_upcoming_versions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    return reports.superseded_upcoming_versions(i.raw_tasks, i.tasks, as_of)


# -- checks ------------------------------------------------------------------------------


def duplicate_task_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_task_ids(Inputs(spark, root).raw_tasks)


def duplicate_location_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_location_ids(Inputs(spark, root).raw_locations)


def missing_required_fields(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_required_fields(Inputs(spark, root).tasks)


def unaccepted_values(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return quality.unaccepted_values(i.tasks, i.locations)


def dangling_location_refs(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return quality.dangling_location_refs(i.tasks, i.locations)


def lifecycle_violations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.lifecycle_violations(Inputs(spark, root).tasks, as_of)


def invalid_location_zones(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    return quality.invalid_location_zones(i.raw_locations, tasks.upcoming_tasks(i.tasks, as_of))


def forecast_zone_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.forecast_zone_mismatch(Inputs(spark, root).classified)


def forecast_value_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.forecast_value_checks(Inputs(spark, root).forecasts)


def response_replays(spark: SparkSession, root: str) -> DataFrame:
    return quality.response_replays(Inputs(spark, root).responses)


def budget_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.budget_out_of_range(Inputs(spark, root).tasks)


def quality_checks(inputs: Inputs, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The ten checks of the quality report, by name, in report order."""
    upcoming = tasks.upcoming_tasks(inputs.tasks, as_of)
    return {
        "duplicate_task_ids": quality.duplicate_task_ids(inputs.raw_tasks),
        "duplicate_location_ids": quality.duplicate_location_ids(inputs.raw_locations),
        "missing_required_fields": quality.missing_required_fields(inputs.tasks),
        "unaccepted_values": quality.unaccepted_values(inputs.tasks, inputs.locations),
        "dangling_location_refs": quality.dangling_location_refs(inputs.tasks, inputs.locations),
        "lifecycle_violations": quality.lifecycle_violations(inputs.tasks, as_of),
        "invalid_location_zones": quality.invalid_location_zones(inputs.raw_locations, upcoming),
        "forecast_zone_mismatch": quality.forecast_zone_mismatch(inputs.classified),
        "forecast_value_checks": quality.forecast_value_checks(inputs.forecasts),
        "response_replays": quality.response_replays(inputs.responses),
    }


# -- forecasts ----------------------------------------------------------------------------


def parse_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).forecasts


def rejected_responses(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.rejected_responses(Inputs(spark, root).classified)


def latest_forecasts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return Inputs(spark, root).latest(as_of)


def location_day_hazard(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    return forecasts.location_day_hazard(Inputs(spark, root).latest(as_of), model)


def attach_forecasts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    dated = places.task_local_dates(i.tasks, i.locations).select("task_id", "location_id", "scheduled_local_date")
    return _attach_forecasts(dated, i.latest(as_of)).select(
        "task_id",
        "location_id",
        "scheduled_local_date",
        "response_id",
        F.col("forecast_fetched_at").alias("fetched_at"),
        "precipitation_mm",
        "wind_max_kmh",
        "temp_max_c",
        "temp_min_c",
    )


def forecast_requests(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    return forecasts.forecast_requests(i.locations, tasks.upcoming_tasks(i.tasks, as_of), as_of)


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.forecast_revisions(Inputs(spark, root).forecasts)


def forecast_stability_by_lead(spark: SparkSession, root: str) -> DataFrame:
    return reports.forecast_stability_by_lead(forecasts.forecast_revisions(Inputs(spark, root).forecasts))


def fetch_outcomes_by_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.fetch_outcomes_by_day(forecasts.response_outcomes(Inputs(spark, root).classified))


def locations_failing_fetch(spark: SparkSession, root: str) -> DataFrame:
    return reports.locations_failing_fetch(Inputs(spark, root).classified)


def late_landed_responses(spark: SparkSession, root: str, max_delay_minutes: int = 60) -> DataFrame:
    distinct = forecasts.distinct_responses(Inputs(spark, root).responses)
    return reports.late_landed_responses(distinct, max_delay_minutes)


def stale_forecast_locations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, max_age_hours: int = 30) -> DataFrame:
    i = Inputs(spark, root)
    upcoming = tasks.upcoming_tasks(i.tasks, as_of)
    requests = forecasts.forecast_requests(i.locations, upcoming, as_of)
    return reports.stale_forecast_locations(requests, i.forecasts, upcoming, as_of, max_age_hours)


def forecast_coverage_gaps(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    return reports.forecast_coverage_gaps(build_mart(i, as_of), i.latest(as_of), i.forecasts, as_of)


# -- risk reports ---------------------------------------------------------------------------


def risk_status_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.risk_status_summary(build_mart(Inputs(spark, root), as_of))


def risk_by_location_day(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.risk_by_location_day(build_mart(Inputs(spark, root), as_of))


def risk_by_lead_time(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.risk_by_lead_time(build_mart(Inputs(spark, root), as_of), as_of)


def location_risk_outlook(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = reports.OUTLOOK_DAYS, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    i = Inputs(spark, root)
    hazard = forecasts.location_day_hazard(i.latest(as_of), model)
    return reports.location_risk_outlook(i.locations, hazard, build_mart(i, as_of, model), as_of, days)


def country_daily_risk(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.country_daily_risk(build_mart(Inputs(spark, root), as_of))


def risk_by_category(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    return reports.risk_by_category(build_mart(Inputs(spark, root), as_of, model), model)


def budget_at_risk(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.budget_at_risk(build_mart(Inputs(spark, root), as_of))


def top_risk_tasks_per_city(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    return reports.top_risk_tasks_per_city(build_mart(Inputs(spark, root), as_of), k)


def high_risk_alerts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    return reports.high_risk_alerts(build_mart(Inputs(spark, root), as_of, model), model)


def local_date_rollovers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    upcoming = tasks.upcoming_tasks(i.tasks, as_of)
    return reports.local_date_rollovers(places.with_local_dates(places.attach_locations(upcoming, i.locations)))


def risk_label_changes(
    spark: SparkSession, root: str, from_as_of="2026-10-23 06:00:00", to_as_of=DEFAULT_AS_OF
) -> DataFrame:
    i = Inputs(spark, root)
    return reports.risk_label_changes(build_mart(i, from_as_of), build_mart(i, to_as_of))


def mart_row_check(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    return reports.mart_row_check(build_mart(i, as_of), i.raw_tasks)


# Daily cut-offs of the forecast window: 06:00 UTC from 18 to 25 October 2026.
BACKFILL_CUTOFFS = tuple(f"2026-10-{day:02d} 06:00:00" for day in range(18, 26))


def score_at_cutoffs(dated: DataFrame, inputs: Inputs, cutoffs, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Placed and dated tasks, one row per task and ``as_of``, scored with what was forecast by then.

    Forecasts are staged once, expanded over the (few) cut-offs with ``explode`` and matched
    on (cut-off, location, local date), so nothing is parsed again for each cut-off.
    """
    last_cut = max(instant(c) for c in cutoffs)
    fc = (
        inputs.forecasts.filter(F.col("fetched_at") <= instant_lit(last_cut))
        .withColumn("as_of", F.explode(F.array(*[instant_lit(c) for c in cutoffs])))
        .filter(F.col("fetched_at") <= F.col("as_of"))
    )
    latest = dedup.latest_per_key(fc, ["as_of", "location_id", "forecast_date"], ["fetched_at", "response_id"])
    right = latest.select(
        F.col("as_of").alias("_f_as_of"),
        F.col("location_id").alias("_f_location_id"),
        "forecast_date",
        *WEATHER_COLUMNS,
    )
    weathered = left_join_spread(
        dated,
        right,
        ["as_of", "location_id", "scheduled_local_date"],
        ["_f_as_of", "_f_location_id", "forecast_date"],
        row_id="task_id",
    )
    return with_risk(weathered, F.col("as_of"), model)


def risk_backfill(inputs: Inputs, cutoffs, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Score every current task at each cut-off in one plan; tasks are placed once."""
    placed = places.with_local_dates(places.attach_locations(inputs.tasks.select(*TASK_COLUMNS), inputs.locations))
    dated = tasks.with_exposure(placed, model).withColumn("as_of", F.explode(F.array(*[instant_lit(c) for c in cutoffs])))
    scored = score_at_cutoffs(dated, inputs, cutoffs, model)
    return scored.select("task_id", "as_of", "risk_status", "weather_risk_score", "weather_risk_label")


def risk_backfill_daily(spark: SparkSession, root: str, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    return risk_backfill(Inputs(spark, root), BACKFILL_CUTOFFS, model)


# -- what became of booked work -------------------------------------------------------------


def score_bookings(inputs: Inputs, history: DataFrame, cutoffs=BACKFILL_CUTOFFS, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Upcoming work at each cut-off as it was booked then, with the risk it was given."""
    booked = bookings.booked_at(history, inputs.tasks, cutoffs)
    placed = places.with_local_dates(places.attach_locations(booked, inputs.locations))
    return score_at_cutoffs(tasks.with_exposure(placed, model), inputs, cutoffs, model)


def backtest_risk_labels(spark: SparkSession, root: str, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """How many tasks of each label were then cancelled, moved or completed, per daily cut-off."""
    history = bookings.task_history(read_table(spark, root, "task_state_changes"))
    return bookings.label_outcomes(score_bookings(Inputs(spark, root), history, model=model))


def cancelled_after_high_risk(spark: SparkSession, root: str, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Tasks cancelled after a daily cut-off had labelled them high risk."""
    history = bookings.task_history(read_table(spark, root, "task_state_changes"))
    return bookings.cancelled_after_high_risk(score_bookings(Inputs(spark, root), history, model=model), history)


def hazard_threshold_calibration(spark: SparkSession, root: str, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Share of bookings disrupted at each hazard level of the observed weather."""
    i = Inputs(spark, root)
    history = bookings.task_history(read_table(spark, root, "task_state_changes"))
    observations = read_table(spark, root, "weather_observations")
    return bookings.hazard_threshold_calibration(history, i.tasks, i.locations, observations, model)


def score_bookings_when_made(spark: SparkSession, root: str, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Each booking with the risk known when it was made and what became of it."""
    i = Inputs(spark, root)
    history = bookings.task_history(read_table(spark, root, "task_state_changes"))
    return bookings.score_bookings_when_made(history, i.tasks, i.locations, i.forecasts, model)


def predict_disruption(spark: SparkSession, root: str, as_of="2026-11-01 06:00:00", model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Probability that each pending booking is cancelled or moved, learned from past bookings."""
    i = Inputs(spark, root)
    changes = read_table(spark, root, "task_state_changes")
    return disruption.predict_disruption(changes, i.tasks, i.locations, materialize(i.forecasts), as_of, model=model)


def reschedule_suggestions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """The next low-risk day for each task at medium or high risk."""
    i = Inputs(spark, root)
    return scoring.reschedule_suggestions(build_mart(i, as_of, model), forecasts.location_day_hazard(i.latest(as_of), model), model)


def blend_forecasts(spark: SparkSession, root: str, as_of="2026-11-01 06:00:00") -> DataFrame:
    """Weather of the days after ``as_of``, blended from all forecasts by how right they have proved."""
    forecasts_known = materialize(Inputs(spark, root).forecasts)
    return blending.blend_forecasts(forecasts_known, read_table(spark, root, "weather_observations"), as_of)


# -- places near each other ------------------------------------------------------------------


def hazard_areas(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, min_hazard: int = 60, max_km: float = 25.0, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Neighbouring places with dangerous weather on one day, merged into areas, with the work they hit."""
    i = Inputs(spark, root)
    stored = Inputs(spark, raw_tasks=i.raw_tasks, raw_locations=i.raw_locations, forecasts=materialize(i.forecasts))
    hazard = forecasts.location_day_hazard(stored.latest(as_of), model)
    by_day = reports.risk_by_location_day(build_mart(stored, as_of, model))
    return nearby.hazard_areas(hazard, i.locations, by_day, min_hazard, max_km)


def score_from_nearby_forecasts(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, max_km: float = 50.0, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Upcoming tasks without a forecast, scored with that of the nearest place that has one."""
    i = Inputs(spark, root)
    latest = materialize(i.latest(as_of))
    mart = score_tasks(i.tasks, i.locations, latest, as_of, model)
    return nearby.score_from_nearby(mart, forecasts.location_day_hazard(latest, model), i.locations, max_km, model)


# -- approximate dashboards ----------------------------------------------------------------


def approx_distinct_tasks_by_location(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_tasks_by_location(Inputs(spark, root).raw_tasks)


def approx_budget_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_budget_quantiles(Inputs(spark, root).tasks)


# -- test input for the deduplication and orphan paths --------------------------------------


def inject_duplicate_versions(spark: SparkSession, root: str, every: int = 37, shift_minutes: int = 90) -> DataFrame:
    return synthetic.inject_duplicate_versions(Inputs(spark, root).tasks, every, shift_minutes)


def inject_orphan_locations(spark: SparkSession, root: str, every: int = 53, missing_id: str = "LOC_MISSING") -> DataFrame:
    return synthetic.inject_orphan_locations(Inputs(spark, root).tasks, every, missing_id)


def forecast_accuracy_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """How far forecasts were from the weather observed later, by days ahead and variable."""
    return reports.forecast_accuracy_by_lead(Inputs(spark, root).forecasts, read_table(spark, root, "weather_observations"))


# Generated tasks per location row when no size is given: about the ratio of the
# marketplace's task rows to its locations.
TASKS_PER_LOCATION = 150


def generate_load_test_tasks(
    spark: SparkSession, root: str, n: int | None = None, as_of=DEFAULT_AS_OF, seed: int = 42
) -> DataFrame:
    """Synthetic raw tasks over the folder's locations; by default 150 per location row."""
    locations = Inputs(spark, root).raw_locations
    size = n if n is not None else TASKS_PER_LOCATION * locations.count()
    return synthetic.generate_load_test_tasks(spark, size, locations, as_of, seed)
