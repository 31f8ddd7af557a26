"""Forecast responses: classification, parsing, latest-per-day selection and hazard.

Every stored response is classified exactly once by ``classify_responses``; the good
ones are exploded into daily rows (``parse_forecasts``) and the rest keep their reason
(``rejected_responses``), so the two sets always partition the distinct responses.

Bodies are parsed with ``try_parse_json`` into a VARIANT; element types are checked
with ``schema_of_variant`` so a JSON string such as ``"2.5"`` is not read as a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrisk.functions.risk import DEFAULT_MODEL, RiskModel
from skyrisk.functions.time import instant_lit, utc_date
from skyrisk.operators.dedup import latest_per_key
from skyrisk.operators.joins import left_join_spread
from skyrisk.schemas import FORECAST_COLUMNS, WEATHER_COLUMNS

# Field names of the daily forecast service's JSON response, per stored column.
WIRE_TIME = "time"
WIRE_FIELDS = {
    "precipitation_mm": "precipitation_sum",
    "wind_max_kmh": "wind_speed_10m_max",
    "temp_max_c": "temperature_2m_max",
    "temp_min_c": "temperature_2m_min",
}
FORECAST_DAYS = 16

REASONS = ("transport_error", "http_error", "malformed_json", "missing_daily", "ragged_arrays", "wrong_timezone")
OUTCOME_OK = "ok"

_NUMERIC_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]

RESPONSE_COLUMNS = ["response_id", "location_id", "fetched_at", "http_status", "attempts", "body", "error", "landed_at"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (rows sharing an id are identical copies)."""
    return responses.select(*RESPONSE_COLUMNS).dropDuplicates(["response_id"])


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Adds ``expr`` as column ``name``, computed exactly once per row.

    The optimizer pushes filters below projections and inlines the projected expression
    into every reference; for an expensive expression such as parsing a JSON body that
    means one evaluation per reference. A column produced by a generator is not inlined:
    filters on it stop above the generator. The singleton ``explode`` keeps every row.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _json_number(element: Column) -> Column:
    kind = F.schema_of_variant(element)
    return F.when(kind.isin(_NUMERIC_KINDS) | kind.startswith("DECIMAL"), F.try_variant_get(element, "$", "double"))


def _daily_array(key: str) -> Column:
    return F.try_variant_get(F.col("_doc"), f"$[0].daily.{key}", "array<variant>")


def classify_responses(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct responses with ``reason`` (NULL when good) and typed daily arrays.

    ``locations`` is ``stg_locations`` output; its cleaned zone is the one a good body
    must report. Columns: the response columns except body, ``location_timezone``,
    ``body_timezone``, ``is_json_object``, ``reason`` and, for good responses only,
    ``n_days`` and ``daily``, the zipped daily arrays of JSON values.
    """
    r = responses.select(*RESPONSE_COLUMNS)
    # The parser stops after the first value. Inside an array, text behind the object is an
    # error or one more element, so only a body that is one whole object passes.
    r = evaluate_once(r, "_doc", F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("\n,null]"))))
    alone = F.size(F.try_variant_get(F.col("_doc"), "$", "array<variant>")) == 2
    is_object = F.coalesce(F.col("body").rlike(r"^[ \t\r\n]*\{") & alone, F.lit(False))
    tz_node = F.try_variant_get(F.col("_doc"), "$[0].timezone", "variant")
    body_tz = F.when(F.schema_of_variant(tz_node) == F.lit("STRING"), F.try_variant_get(tz_node, "$", "string"))
    parts = F.struct(
        is_object.alias("is_json_object"),
        F.when(is_object, body_tz).alias("body_timezone"),
        _daily_array(WIRE_TIME).alias("_time"),
        *[_daily_array(w).alias(f"_{c}") for c, w in WIRE_FIELDS.items()],
    )
    # Bodies are read where they lie: only what they hold goes on to the shuffles below.
    r = evaluate_once(r, "_parts", parts).select("*", "_parts.*").drop("_parts", "_doc", "body")
    zones = locations.select("location_id", F.col("timezone").alias("location_timezone"))
    r = r.dropDuplicates(["response_id"]).join(zones, "location_id", "left")
    n_days = F.size(F.col("_time"))
    ragged = F.lit(False)
    for c in WIRE_FIELDS:
        arr = F.col(f"_{c}")
        ragged = ragged | arr.isNull() | (F.size(arr) != n_days)
    reason = (
        F.when(F.col("http_status").isNull(), F.lit("transport_error"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~F.col("is_json_object"), F.lit("malformed_json"))
        .when(F.col("_time").isNull() | (n_days == 0), F.lit("missing_daily"))
        .when(ragged, F.lit("ragged_arrays"))
        .when(
            F.col("body_timezone").isNull()
            | F.col("location_timezone").isNull()
            | (F.col("body_timezone") != F.col("location_timezone")),
            F.lit("wrong_timezone"),
        )
    )
    good = F.col("reason").isNull()
    days = F.arrays_zip(
        F.col("_time").alias("time"), *[F.col(f"_{c}").alias(c) for c in WIRE_FIELDS]
    )
    return (
        r.withColumn("reason", reason)
        .withColumns({"n_days": F.when(good, n_days), "daily": F.when(good, days)})
        .drop("_time", *[f"_{c}" for c in WIRE_FIELDS])
    )


def parse_forecasts(classified: DataFrame) -> DataFrame:
    """One typed row per good response and array index (see ``classify_responses``).

    Elements are typed after the explode, as plain expressions: a JSON number becomes a
    double, anything else (null, string, boolean) NULL; a time that is not a date is NULL.
    """
    days = classified.select(
        "response_id", "location_id", "fetched_at", F.inline(F.col("daily"))
    )
    return days.select(
        "response_id",
        "location_id",
        "fetched_at",
        utc_date("fetched_at").alias("fetch_date"),
        F.try_variant_get(F.col("time"), "$", "date").alias("forecast_date"),
        *[_json_number(F.col(c)).alias(c) for c in WIRE_FIELDS],
    )


def rejected_responses(classified: DataFrame) -> DataFrame:
    """Every distinct response that yields no forecast rows, with its reason."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "response_id", "location_id", "fetched_at", "http_status", "attempts", "error", "reason"
    )


def response_outcomes(classified: DataFrame) -> DataFrame:
    """Distinct responses with ``outcome``: 'ok' or the rejection reason."""
    return classified.withColumn("outcome", F.coalesce(F.col("reason"), F.lit(OUTCOME_OK)))


def latest_forecasts(forecasts: DataFrame, as_of) -> DataFrame:
    """Per location and local day, the newest forecast fetched at or before ``as_of``.

    Ties on fetched_at go to the greater response_id. A row that landed late competes
    only by its fetched_at.
    """
    known = forecasts.filter(F.col("fetched_at") <= instant_lit(as_of))
    return latest_per_key(known.select(*FORECAST_COLUMNS), ["location_id", "forecast_date"], ["fetched_at", "response_id"])


def with_hazard(df: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Adds rain, wind, heat and cold points and the overall hazard."""
    df = df.withColumns(
        {
            "rain_points": model.rain_points(F.col("precipitation_mm")),
            "wind_points": model.wind_points(F.col("wind_max_kmh")),
            "heat_points": model.heat_points(F.col("temp_max_c")),
            "cold_points": model.cold_points(F.col("temp_min_c")),
        }
    )
    return df.withColumn(
        "hazard", model.hazard(F.col("rain_points"), F.col("wind_points"), F.col("heat_points"), F.col("cold_points"))
    )


def location_day_hazard(latest: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    return with_hazard(latest.select("location_id", "forecast_date", *WEATHER_COLUMNS), model)


def attach_forecasts(dated_tasks: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join of tasks to the latest forecast of their location and local work date.

    ``dated_tasks`` needs task_id, location_id and scheduled_local_date; ``latest`` is
    ``latest_forecasts`` output (unique on location_id and forecast_date), so no task
    is dropped or repeated.
    """
    right = latest.select(
        F.col("location_id").alias("_f_location_id"),
        "forecast_date",
        F.col("response_id"),
        F.col("fetched_at").alias("forecast_fetched_at"),
        *WEATHER_COLUMNS,
    )
    return left_join_spread(
        dated_tasks,
        right,
        ["location_id", "scheduled_local_date"],
        ["_f_location_id", "forecast_date"],
        row_id="task_id",
    )


def forecast_requests(locations: DataFrame, upcoming: DataFrame, as_of) -> DataFrame:
    """One request per location with upcoming work, a valid zone and coordinates."""
    requestable = locations.filter(
        F.col("timezone").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    )
    wanted = upcoming.select("location_id").filter(F.col("location_id").isNotNull())
    return requestable.join(wanted, "location_id", "left_semi").select(
        "location_id",
        "lat",
        "lng",
        "timezone",
        F.lit(FORECAST_DAYS).cast("int").alias("forecast_days"),
        instant_lit(as_of).alias("fetched_at"),
    )


def forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Change of each location-day forecast against the previous fetch of that day.

    Rows are clustered once on (location, day): that satisfies both the per-fetch dedup
    window and the lag window, so the plan shuffles the forecasts once, not twice. A
    cluster holds one location-day's fetches, so it stays small for any hot location.
    """
    clustered = forecasts.repartition("location_id", "forecast_date")
    per_fetch = latest_per_key(clustered, ["location_id", "forecast_date", "fetched_at"], ["response_id"])
    w = Window.partitionBy("location_id", "forecast_date").orderBy("fetched_at")
    prev = {c: F.lag(c).over(w) for c in ["fetched_at", *WEATHER_COLUMNS]}
    out = per_fetch.select(
        "location_id",
        "forecast_date",
        "fetched_at",
        prev["fetched_at"].alias("previous_fetched_at"),
        F.date_diff(F.col("forecast_date"), utc_date("fetched_at")).cast("int").alias("lead_days"),
        (F.col("precipitation_mm") - prev["precipitation_mm"]).alias("precipitation_change"),
        (F.col("wind_max_kmh") - prev["wind_max_kmh"]).alias("wind_change"),
        (F.col("temp_max_c") - prev["temp_max_c"]).alias("temp_max_change"),
        (F.col("temp_min_c") - prev["temp_min_c"]).alias("temp_min_change"),
    )
    return out.filter(F.col("previous_fetched_at").isNotNull())
