"""Reports over the task risk mart and the forecast tables.

All are grouped aggregations or top-k windows over the mart; each aggregates
map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrisk.functions.risk import DEFAULT_MODEL, STATUS_NO_FORECAST, STATUS_NOT_UPCOMING, STATUS_SCORED, RiskModel
from skyrisk.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    instant_lit,
    local_date,
    utc_date,
    whole_units_between,
)
from skyrisk.operators.bookings import latest_observations
from skyrisk.operators.dedup import TASK_VERSION_ORDER, latest_per_key
from skyrisk.operators.forecasts import with_hazard
from skyrisk.operators.tasks import is_upcoming
from skyrisk.schemas import WEATHER_COLUMNS

LABELS = ("high", "medium", "low", "unknown")


def _upcoming_rows(mart: DataFrame) -> DataFrame:
    return mart.filter(F.col("risk_status") != STATUS_NOT_UPCOMING)


def _label_counts() -> list[Column]:
    return [F.count_if(F.col("weather_risk_label") == lbl).alias(lbl) for lbl in LABELS]


def _money(c: Column) -> Column:
    """A budget taken to two decimals, exactly, for summing."""
    return c.cast("decimal(18,2)")


def risk_status_summary(mart: DataFrame) -> DataFrame:
    return mart.groupBy("risk_status", "weather_risk_label").agg(F.count(F.lit(1)).alias("tasks"))


def risk_by_location_day(mart: DataFrame) -> DataFrame:
    high = F.col("weather_risk_label") == "high"
    return (
        _upcoming_rows(mart)
        .groupBy("location_id", "scheduled_local_date")
        .agg(
            F.count(F.lit(1)).alias("upcoming"),
            F.count_if(F.col("risk_status") == STATUS_SCORED).alias("scored"),
            *_label_counts(),
            F.sum(F.when(high, _money(F.col("budget")))).alias("_budget_high"),
        )
        .withColumn("budget_high", F.coalesce(F.col("_budget_high"), F.lit(0)).cast("decimal(18,2)"))
        .drop("_budget_high")
    )


def risk_by_lead_time(mart: DataFrame, as_of) -> DataFrame:
    """Upcoming tasks per whole days from the as-of instant to the work, by risk label.

    Shows how far ahead the mart warns about weather trouble: work beyond the forecast
    horizon can only be ``no_forecast``.
    """
    high = F.col("weather_risk_label") == "high"
    lead = whole_units_between(instant_lit(as_of), F.col("scheduled_at"), MICROS_PER_DAY)
    return (
        _upcoming_rows(mart)
        .groupBy(lead.alias("lead_days"))
        .agg(
            F.count(F.lit(1)).alias("upcoming"),
            F.count_if(F.col("risk_status") == STATUS_SCORED).alias("scored"),
            *_label_counts(),
            F.sum(F.when(high, _money(F.col("budget")))).alias("_budget_high"),
        )
        .withColumn("budget_high", F.coalesce(F.col("_budget_high"), F.lit(0)).cast("decimal(18,2)"))
        .drop("_budget_high")
    )


# Local days in a location outlook, starting with the as-of instant's local date.
OUTLOOK_DAYS = 14


def location_risk_outlook(locations: DataFrame, hazard: DataFrame, mart: DataFrame, as_of, days: int = OUTLOOK_DAYS) -> DataFrame:
    """Per location with a valid zone, its next ``days`` local days with the day hazard
    and the number and budget of upcoming outdoor tasks on each.

    The calendar is generated per location row on the executors (``days`` rows each),
    and the hazard and the outdoor-work aggregate are both keyed on (location, local
    date), so all three sides join on the same partitioning. A day with no forecast
    keeps a NULL hazard; a day with no outdoor work counts zero.
    """
    zoned = locations.filter(F.col("timezone").isNotNull()).select("location_id", "city", "country", "timezone")
    start = local_date(instant_lit(as_of), F.col("timezone"))
    calendar = zoned.select(
        "*", F.posexplode(F.sequence(start, F.date_add(start, days - 1))).alias("day_offset", "outlook_date")
    )
    day_hazard = hazard.select(
        "location_id", F.col("forecast_date").alias("outlook_date"), "rain_points", "wind_points", "heat_points",
        "cold_points", "hazard",
    )
    outdoor = (
        _upcoming_rows(mart)
        .filter((F.col("exposure") == "outdoor") & F.col("scheduled_local_date").isNotNull())
        .groupBy("location_id", F.col("scheduled_local_date").alias("outlook_date"))
        .agg(F.count(F.lit(1)).alias("_tasks"), F.sum(_money(F.col("budget"))).alias("_budget"))
    )
    keys = ["location_id", "outlook_date"]
    return (
        calendar.join(day_hazard, keys, "left")
        .join(outdoor, keys, "left")
        .select(
            "location_id",
            "city",
            "country",
            "timezone",
            F.col("day_offset").cast("int").alias("day_offset"),
            "outlook_date",
            "rain_points",
            "wind_points",
            "heat_points",
            "cold_points",
            "hazard",
            F.coalesce(F.col("_tasks"), F.lit(0)).alias("outdoor_tasks"),
            F.coalesce(F.col("_budget"), F.lit(0)).cast("decimal(18,2)").alias("outdoor_budget"),
        )
    )


def country_daily_risk(mart: DataFrame) -> DataFrame:
    return (
        _upcoming_rows(mart)
        .groupBy("country", "scheduled_local_date")
        .agg(
            F.count(F.lit(1)).alias("upcoming"),
            F.count_distinct("location_id").alias("locations"),
            *_label_counts(),
        )
    )


def risk_by_category(mart: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    return (
        _upcoming_rows(mart)
        .groupBy("category", "weather_risk_label")
        .agg(F.count(F.lit(1)).alias("tasks"), F.avg("weather_risk_score").alias("avg_score"))
        .select("category", "weather_risk_label", model.exposure(F.col("category")).alias("exposure"), "tasks", "avg_score")
    )


def budget_at_risk(mart: DataFrame) -> DataFrame:
    return (
        _upcoming_rows(mart)
        .groupBy("country", "weather_risk_label")
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.sum(_money(F.col("budget"))).alias("_total"),
            F.count_if(F.col("budget").isNull()).alias("budget_null"),
        )
        .select(
            "country",
            "weather_risk_label",
            "tasks",
            F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(18,2)").alias("budget_total"),
            "budget_null",
        )
    )


def top_risk_tasks_per_city(mart: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-scored tasks per location (ties: greater budget, then smaller id)."""
    w = Window.partitionBy("location_id").orderBy(
        F.col("weather_risk_score").desc(), F.col("budget").desc_nulls_last(), F.col("task_id").asc()
    )
    return (
        mart.filter(F.col("risk_status") == STATUS_SCORED)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("location_id", "city", "rank", "task_id", "weather_risk_score", "budget", "scheduled_local_date")
    )


def high_risk_alerts(mart: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """High-risk tasks with the weather variable that drives their score.

    A high label implies a matched forecast, whose four values the mart row carries, so
    the points are recomputed in place rather than joined back from the forecast table.
    """
    joined = with_hazard(mart.filter(F.col("weather_risk_label") == "high"), model)
    top = F.greatest("rain_points", "wind_points", "heat_points", "cold_points")
    driver = (
        F.when(F.col("rain_points") == top, F.lit("rain"))
        .when(F.col("wind_points") == top, F.lit("wind"))
        .when(F.col("heat_points") == top, F.lit("heat"))
        .when(F.col("cold_points") == top, F.lit("cold"))
    )
    return joined.select(
        "task_id",
        "title",
        "category",
        "location_id",
        "city",
        "timezone",
        "scheduled_at",
        "scheduled_local_date",
        "weather_risk_score",
        driver.alias("driver"),
    )


def local_date_rollovers(upcoming_dated: DataFrame) -> DataFrame:
    """Upcoming tasks whose local work date is not their UTC date."""
    return (
        upcoming_dated.filter(
            F.col("scheduled_local_date").isNotNull() & (F.col("scheduled_local_date") != F.col("scheduled_utc_date"))
        )
        .withColumn("day_shift", F.date_diff("scheduled_local_date", "scheduled_utc_date").cast("int"))
        .select(
            "task_id", "location_id", "timezone", "scheduled_at", "scheduled_utc_date", "scheduled_local_date", "day_shift"
        )
    )


def risk_label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Tasks whose status, score or label differ between two marts (NULL equals NULL)."""
    old = before.select(
        "task_id",
        F.col("risk_status").alias("old_status"),
        F.col("weather_risk_score").alias("old_score"),
        F.col("weather_risk_label").alias("old_label"),
    )
    new = after.select(
        "task_id",
        F.col("risk_status").alias("new_status"),
        F.col("weather_risk_score").alias("new_score"),
        F.col("weather_risk_label").alias("new_label"),
    )
    same = (
        F.col("old_status").eqNullSafe(F.col("new_status"))
        & F.col("old_score").eqNullSafe(F.col("new_score"))
        & F.col("old_label").eqNullSafe(F.col("new_label"))
    )
    return (
        old.join(new, "task_id", "inner")
        .filter(~same)
        .select("task_id", "old_status", "new_status", "old_score", "new_score", "old_label", "new_label")
    )


def preview(df: DataFrame, n: int = 10, order_by: str = "task_id") -> DataFrame:
    """First n rows in ``order_by`` order (a top-n sort, not a full sort)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def mart_row_check(mart: DataFrame, raw_tasks: DataFrame) -> DataFrame:
    """One row: mart rows, distinct raw task ids, duplicated mart keys and the verdict."""
    none = F.lit(None).cast("bigint")
    mart_stats = (
        mart.groupBy("task_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(
            F.sum("_n").cast("bigint").alias("mart_rows"),
            F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
            none.alias("distinct_tasks"),
        )
    )
    distinct = raw_tasks.agg(
        none.alias("mart_rows"), none.alias("duplicate_keys"), F.count_distinct("task_id").alias("distinct_tasks")
    )
    both = mart_stats.unionByName(distinct).agg(
        F.max("mart_rows").alias("mart_rows"),
        F.max("duplicate_keys").alias("duplicate_keys"),
        F.max("distinct_tasks").alias("distinct_tasks"),
    )
    mart_rows = F.coalesce(F.col("mart_rows"), F.lit(0)).cast("bigint")
    return both.select(
        mart_rows.alias("mart_rows"),
        "distinct_tasks",
        "duplicate_keys",
        ((mart_rows == F.col("distinct_tasks")) & (F.col("duplicate_keys") == 0)).alias("ok"),
    )


def forecast_coverage_gaps(mart: DataFrame, latest: DataFrame, forecasts: DataFrame, as_of) -> DataFrame:
    """Groups of unscorable upcoming sensitive tasks and why their forecast is missing."""
    gaps = (
        mart.filter(F.col("risk_status") == STATUS_NO_FORECAST)
        .groupBy("location_id", "scheduled_local_date")
        .agg(F.count(F.lit(1)).alias("tasks"))
    )
    has_row = latest.select(
        F.col("location_id").alias("_l_location_id"),
        F.col("forecast_date").alias("_l_date"),
        F.lit(True).alias("_has_row"),
    )
    newest = (
        forecasts.filter(F.col("fetched_at") <= instant_lit(as_of))
        .groupBy(F.col("location_id").alias("_n_location_id"))
        .agg(F.max("fetched_at").alias("latest_fetched_at"))
    )
    out = gaps.join(
        has_row,
        (F.col("location_id") == F.col("_l_location_id")) & (F.col("scheduled_local_date") == F.col("_l_date")),
        "left",
    ).join(newest, F.col("location_id") == F.col("_n_location_id"), "left")
    return out.select(
        "location_id",
        "scheduled_local_date",
        "tasks",
        F.coalesce(F.col("_has_row"), F.lit(False)).alias("has_forecast_row"),
        "latest_fetched_at",
    )


def stale_forecast_locations(
    requests: DataFrame, forecasts: DataFrame, upcoming: DataFrame, as_of, max_age_hours: int = 30
) -> DataFrame:
    """Requested locations whose newest good forecast is older than the limit or missing."""
    cutoff = instant_lit(as_of)
    newest = (
        forecasts.filter(F.col("fetched_at") <= cutoff)
        .groupBy("location_id")
        .agg(F.max("fetched_at").alias("last_good_fetched_at"))
    )
    counts = upcoming.groupBy("location_id").agg(F.count(F.lit(1)).alias("upcoming_tasks"))
    age = whole_units_between(F.col("last_good_fetched_at"), cutoff, MICROS_PER_HOUR)
    out = requests.select("location_id", "timezone").join(newest, "location_id", "left").join(counts, "location_id", "left")
    stale = F.col("last_good_fetched_at").isNull() | (
        F.unix_micros(cutoff) - F.unix_micros(F.col("last_good_fetched_at")) > F.lit(max_age_hours * MICROS_PER_HOUR)
    )
    return out.filter(stale).select(
        "location_id",
        "timezone",
        "last_good_fetched_at",
        age.alias("age_hours"),
        F.coalesce(F.col("upcoming_tasks"), F.lit(0)).cast("bigint").alias("upcoming_tasks"),
    )


def fetch_outcomes_by_day(outcomes: DataFrame) -> DataFrame:
    """Per UTC fetch date and outcome: responses, retried responses and locations."""
    return (
        outcomes.groupBy(utc_date("fetched_at").alias("fetch_date"), "outcome")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if(F.col("attempts") > 1).alias("retried"),
            F.count_distinct("location_id").alias("locations"),
        )
    )


def locations_failing_fetch(outcomes: DataFrame) -> DataFrame:
    """Location and fetch day pairs with responses but none accepted."""
    return (
        outcomes.groupBy("location_id", utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if(F.col("reason").isNull()).alias("_good"),
            F.array_sort(F.collect_set("reason")).alias("reasons"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .filter(F.col("_good") == 0)
        .select("location_id", "fetch_date", "responses", "reasons", "last_fetched_at")
    )


def late_landed_responses(distinct: DataFrame, max_delay_minutes: int = 60) -> DataFrame:
    """Responses that landed late, and whether a newer fetch of the place landed first.

    ``overtaken`` compares a response with the earliest landing among strictly later
    fetches of the same location: a running minimum from the latest fetch backwards, so
    the work grows in line with a location's responses.
    """
    fetched_us = F.unix_micros("fetched_at")
    later = (
        Window.partitionBy("location_id")
        .orderBy(fetched_us.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_next = distinct.select(
        "response_id",
        "location_id",
        "fetched_at",
        "landed_at",
        F.min("landed_at").over(later).alias("_first_later_landing"),
    )
    delay = whole_units_between(F.col("fetched_at"), F.col("landed_at"), MICROS_PER_MINUTE)
    late = F.unix_micros("landed_at") - F.unix_micros("fetched_at") > F.lit(max_delay_minutes * MICROS_PER_MINUTE)
    return with_next.filter(late).select(
        "response_id",
        "location_id",
        "fetched_at",
        "landed_at",
        delay.alias("delay_minutes"),
        F.coalesce(F.col("_first_later_landing") < F.col("landed_at"), F.lit(False)).alias("overtaken"),
    )


def superseded_upcoming_versions(raw_tasks: DataFrame, tasks: DataFrame, as_of) -> DataFrame:
    """Tasks not upcoming now whose older version was upcoming.

    The kept version is not upcoming, so every upcoming raw row of such a task is an
    older version; the best of them comes from a top-1 window, not a full ranking.
    """
    stale = latest_per_key(
        raw_tasks.filter(F.col("task_id").isNotNull() & is_upcoming(as_of)), ["task_id"], TASK_VERSION_ORDER
    ).select(
        "task_id",
        F.col("posted_at").alias("stale_posted_at"),
        F.col("scheduled_at").alias("stale_scheduled_at"),
    )
    kept = tasks.filter(~is_upcoming(as_of)).select(
        "task_id", F.col("state").alias("kept_state"), F.col("posted_at").alias("kept_posted_at")
    )
    return kept.join(stale, "task_id", "inner").select(
        "task_id", "kept_state", "kept_posted_at", "stale_posted_at", "stale_scheduled_at"
    )


def duplicate_task_versions(ranked_versions: DataFrame) -> DataFrame:
    """Distinct versions of tasks that have more than one, with rank and state change."""
    per_task = Window.partitionBy("task_id")
    kept_state = F.first(F.when(F.col("version_rank") == 1, F.struct(F.col("state").alias("s"))), ignorenulls=True).over(
        per_task
    )
    out = ranked_versions.select(
        "task_id",
        "version_rank",
        "posted_at",
        "state",
        "scheduled_at",
        F.count(F.lit(1)).over(per_task).alias("_versions"),
        kept_state["s"].alias("_kept_state"),
    )
    return out.filter(F.col("_versions") > 1).select(
        "task_id",
        "version_rank",
        "posted_at",
        "state",
        "scheduled_at",
        (F.col("version_rank") == 1).alias("kept"),
        (~F.col("state").eqNullSafe(F.col("_kept_state"))).alias("state_changed"),
    )


def forecast_stability_by_lead(revisions: DataFrame) -> DataFrame:
    """Mean absolute change of each forecast variable between successive fetches, per
    days between the fetch (UTC date) and the forecast day.

    ``revisions`` is ``forecast_revisions`` output. Large changes at long leads say how
    little a far-out score should be trusted.
    """
    return revisions.groupBy("lead_days").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.avg(F.abs("precipitation_change")).alias("mean_abs_precipitation_change"),
        F.avg(F.abs("wind_change")).alias("mean_abs_wind_change"),
        F.avg(F.abs("temp_max_change")).alias("mean_abs_temp_max_change"),
        F.avg(F.abs("temp_min_change")).alias("mean_abs_temp_min_change"),
    )


def forecast_accuracy_by_lead(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Forecast and observed weather by whole days ahead: means and mean absolute error.

    ``forecasts`` is ``parse_forecasts`` output. Of a day's observations the one recorded
    last counts. Only pairs of finite numbers are compared.
    """
    observed = latest_observations(observations)
    actual = observed.select("location_id", F.col("observed_date").alias("forecast_date"), *[F.col(c).alias(f"_{c}") for c in WEATHER_COLUMNS])
    pairs = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).alias("forecast"), F.col(f"_{c}").alias("observed")) for c in WEATHER_COLUMNS])
    compared = forecasts.join(actual, ["location_id", "forecast_date"]).select(
        F.date_diff("forecast_date", "fetch_date").cast("int").alias("lead_days"), F.inline(pairs)
    )
    finite = (F.abs("forecast") < float("inf")) & (F.abs("observed") < float("inf"))
    return compared.filter(finite).groupBy("lead_days", "variable").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("forecast").alias("mean_forecast"),
        F.avg("observed").alias("mean_observed"),
        F.avg(F.abs(F.col("forecast") - F.col("observed"))).alias("mean_absolute_error"),
    )
