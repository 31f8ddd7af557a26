"""Data-quality checks. Each check returns its violating rows; an empty result passes.

Checks report and never change data. They are plain aggregations and anti-joins with
partial (map-side) aggregation, so a hot key costs one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrisk.functions.risk import BUDGET_RANGES, CATEGORIES, COUNTRY_CODES, TASK_STATES
from skyrisk.functions.time import instant_lit
from skyrisk.functions.zones import valid_zone_or_null
from skyrisk.operators.forecasts import RESPONSE_COLUMNS

REQUIRED_TASK_FIELDS = ("title", "category", "location_id", "posted_at", "state", "budget")


def _named_flags(flags: list[tuple[str, Column]]) -> Column:
    """Array of the names whose flag is true (NULL flags count as false)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in flags]))


def duplicate_task_ids(raw_tasks: DataFrame) -> DataFrame:
    """Non-NULL task ids in more than one raw row, with version counts and posting span."""
    return (
        raw_tasks.filter(F.col("task_id").isNotNull())
        .groupBy("task_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("posted_at").alias("versions"),
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
        )
        .filter(F.col("row_count") > 1)
    )


def duplicate_location_ids(raw_locations: DataFrame) -> DataFrame:
    return (
        raw_locations.filter(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def missing_required_fields(tasks: DataFrame) -> DataFrame:
    """One row per deduplicated task and required column that is NULL."""
    flags = [(c, F.col(c).isNull()) for c in REQUIRED_TASK_FIELDS]
    return tasks.select("task_id", F.explode(_named_flags(flags)).alias("column_name"))


def _unaccepted(df: DataFrame, table: str, column: str, accepted: tuple[str, ...]) -> DataFrame:
    col = F.col(column)
    return (
        df.filter(col.isNotNull() & ~col.isin(list(accepted)))
        .groupBy(col.alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
    )


def unaccepted_values(tasks: DataFrame, locations: DataFrame) -> DataFrame:
    """States, categories and country codes outside the documented sets, with counts."""
    return (
        _unaccepted(tasks, "stg_tasks", "state", TASK_STATES)
        .unionByName(_unaccepted(tasks, "stg_tasks", "category", CATEGORIES))
        .unionByName(_unaccepted(locations, "stg_locations", "country", COUNTRY_CODES))
    )


def dangling_location_refs(tasks: DataFrame, locations: DataFrame) -> DataFrame:
    """Non-NULL task location ids with no exactly equal location row, with task counts."""
    known = locations.select("location_id").filter(F.col("location_id").isNotNull())
    return (
        tasks.filter(F.col("location_id").isNotNull())
        .join(known, "location_id", "left_anti")
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("task_count"))
    )


def lifecycle_violations(tasks: DataFrame, as_of) -> DataFrame:
    """One row per task and broken lifecycle rule; a comparison with a NULL side passes."""
    state = F.col("state")
    assigned, scheduled, posted = F.col("assigned_at"), F.col("scheduled_at"), F.col("posted_at")
    cutoff = instant_lit(as_of)
    rules = [
        ("open_with_timestamps", (state == "open") & (assigned.isNotNull() | scheduled.isNotNull())),
        ("assigned_missing_timestamps", (state == "assigned") & (assigned.isNull() | scheduled.isNull())),
        ("completed_missing_timestamps", (state == "completed") & (assigned.isNull() | scheduled.isNull())),
        ("assigned_before_posted", assigned < posted),
        ("scheduled_before_assigned", scheduled < assigned),
        ("assigned_after_as_of", assigned > cutoff),
        ("completed_future_schedule", (state == "completed") & (scheduled > cutoff)),
    ]
    return tasks.select("task_id", "state", F.explode(_named_flags(rules)).alias("rule"))


def invalid_location_zones(raw_locations: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Locations with a NULL or invalid zone and the number of upcoming tasks they block."""
    bad = raw_locations.filter(valid_zone_or_null("timezone").isNull()).select("location_id", "timezone")
    counts = (
        upcoming.filter(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("upcoming_tasks"))
    )
    return bad.join(counts, "location_id", "left").select(
        "location_id", "timezone", F.coalesce(F.col("upcoming_tasks"), F.lit(0)).cast("bigint").alias("upcoming_tasks")
    )


def forecast_zone_mismatch(classified: DataFrame) -> DataFrame:
    """Status-200 JSON objects whose 'timezone' string differs from the location's zone."""
    differs = F.col("location_timezone").isNull() | (F.col("body_timezone") != F.col("location_timezone"))
    return classified.filter(
        (F.col("http_status") == 200) & F.col("is_json_object") & F.col("body_timezone").isNotNull() & differs
    ).select("response_id", "location_id", "fetched_at", "body_timezone", "location_timezone")


def forecast_value_checks(forecasts: DataFrame) -> DataFrame:
    """One row per parsed forecast row and broken plausibility rule."""
    p, w = F.col("precipitation_mm"), F.col("wind_max_kmh")
    hi, lo = F.col("temp_max_c"), F.col("temp_min_c")

    def outside(c: Column) -> Column:
        return (c < -60) | (c > 60)

    rules = [
        ("negative_precipitation", p < 0),
        ("negative_wind", w < 0),
        ("min_above_max", lo > hi),
        ("implausible_temperature", F.coalesce(outside(hi), F.lit(False)) | F.coalesce(outside(lo), F.lit(False))),
    ]
    return forecasts.select("response_id", "location_id", "forecast_date", F.explode(_named_flags(rules)).alias("rule"))


def response_replays(responses: DataFrame) -> DataFrame:
    """Response ids landed more than once, and whether all copies are identical."""
    whole_row = F.struct(*[F.col(c) for c in RESPONSE_COLUMNS])
    return (
        responses.groupBy("response_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole_row).alias("_variants"))
        .filter(F.col("row_count") > 1)
        .select("response_id", "row_count", (F.col("_variants") == 1).alias("identical"))
    )


def budget_out_of_range(tasks: DataFrame) -> DataFrame:
    """Deduplicated tasks with a budget not above 0 or outside its category's range."""
    budget, category = F.col("budget"), F.col("category")
    outside = F.lit(False)
    for name, (low, high) in BUDGET_RANGES.items():
        outside = outside | ((category == name) & ((budget < low) | (budget > high)))
    problem = F.when(budget <= 0, F.lit("not_positive")).when(outside, F.lit("outside_range"))
    return (
        tasks.filter(budget.isNotNull())
        .select("task_id", "category", "budget", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def load_audit(raw_tasks: DataFrame, tasks: DataFrame) -> DataFrame:
    """Rows and exact distinct task ids before and after deduplication."""

    def audit(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("task_id").alias("distinct_task_ids"),
            F.count_if(F.col("task_id").isNull()).alias("null_task_ids"),
        ).select(
            F.lit(name).alias("table_name"),
            "rows",
            "distinct_task_ids",
            "null_task_ids",
            (F.col("rows") - F.col("distinct_task_ids") - F.col("null_task_ids")).alias("extra_rows"),
        )

    return audit(raw_tasks, "raw_tasks").unionByName(audit(tasks, "stg_tasks"))
