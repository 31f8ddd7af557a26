"""DuckDB SQL stating what each job returns, over views named after the raw tables.

These queries are a second, independent statement of the jobs' results: they use
DuckDB's own JSON and time-zone functions rather than anything in this package, so the
tests can compare each Spark job with them on the same tables. Parameters are the
jobs' defaults.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2026-10-24 06:00:00+00'"
FROM_AS_OF = "TIMESTAMPTZ '2026-10-23 06:00:00+00'"

_ORDER = (
    "posted_at DESC NULLS LAST, title DESC NULLS LAST, category DESC NULLS LAST, location_id DESC NULLS LAST, "
    "state DESC NULLS LAST, budget DESC NULLS LAST, assigned_at DESC NULLS LAST, scheduled_at DESC NULLS LAST"
)
_TASK_COLS = "task_id, title, category, location_id, posted_at, state, budget, assigned_at, scheduled_at"

OUTDOOR = "('Gardening', 'Roof Cleaning', 'Lawn Mowing', 'Pool Cleaning', 'Exterior Painting')"
INDOOR = "('Tax Return', 'Online Tutoring', 'Graphic Design', 'Bookkeeping')"
ALL_CATEGORIES = (
    "('Gardening', 'Roof Cleaning', 'Lawn Mowing', 'Pool Cleaning', 'Exterior Painting', 'Tax Return', "
    "'Online Tutoring', 'Graphic Design', 'Bookkeeping', 'Photography', 'Event Setup', 'Moving & Removals', 'Cleaning')"
)

STAGING_CTES = f"""
stg_tasks AS (
  SELECT {_TASK_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY {_ORDER}) AS rn
    FROM raw_tasks WHERE task_id IS NOT NULL)
  WHERE rn = 1),
zones AS (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%'),
stg_locations AS (
  SELECT location_id, city, country, lat, lng,
         CASE WHEN timezone IN (SELECT name FROM zones) THEN timezone END AS timezone
  FROM raw_locations)"""


def _num(field: str) -> str:
    path = f"'$.daily.{field}[' || i || ']'"
    return (
        f"CASE WHEN json_type(body, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract_string(body, {path}) AS DOUBLE) END"
    )


def _is_array(field: str) -> str:
    return f"coalesce(json_type(body, '$.daily.{field}') = 'ARRAY', false)"


def _len(field: str) -> str:
    return f"json_array_length(body, '$.daily.{field}')"


_WEATHER = ("precipitation_sum", "wind_speed_10m_max", "temperature_2m_max", "temperature_2m_min")
_RAGGED = " OR ".join(f"NOT {_is_array(f)} OR {_len(f)} <> n_days" for f in _WEATHER)

FORECAST_CTES = f"""
resp AS (SELECT DISTINCT * FROM forecast_responses),
obj AS (
  SELECT r.*, l.timezone AS location_timezone,
         coalesce(CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT' END, false) AS is_obj
  FROM resp r LEFT JOIN stg_locations l ON l.location_id = r.location_id),
obj2 AS (
  SELECT *,
         CASE WHEN is_obj AND json_type(body, '$.timezone') = 'VARCHAR'
              THEN json_extract_string(body, '$.timezone') END AS body_timezone,
         CAST(CASE WHEN is_obj AND {_is_array('time')} THEN {_len('time')} END AS BIGINT) AS n_days
  FROM obj),
cls AS (
  SELECT *,
    CASE WHEN http_status IS NULL THEN 'transport_error'
         WHEN http_status <> 200 THEN 'http_error'
         WHEN NOT is_obj THEN 'malformed_json'
         WHEN n_days IS NULL OR n_days = 0 THEN 'missing_daily'
         WHEN {_RAGGED} THEN 'ragged_arrays'
         WHEN body_timezone IS NULL OR location_timezone IS NULL OR body_timezone <> location_timezone
              THEN 'wrong_timezone'
    END AS reason
  FROM obj2),
parsed AS (
  SELECT response_id, location_id, fetched_at,
         CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
         TRY_CAST(json_extract_string(body, '$.daily.time[' || i || ']') AS DATE) AS forecast_date,
         {_num('precipitation_sum')} AS precipitation_mm,
         {_num('wind_speed_10m_max')} AS wind_max_kmh,
         {_num('temperature_2m_max')} AS temp_max_c,
         {_num('temperature_2m_min')} AS temp_min_c
  FROM (SELECT *, unnest(range(n_days)) AS i FROM cls WHERE reason IS NULL))"""


def _latest_cte(as_of: str, name: str = "latest") -> str:
    return f"""
{name} AS (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, forecast_date
                                 ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM parsed WHERE fetched_at <= {as_of})
  WHERE rn = 1)"""


def _points(col: str, a: str, b: str, c: str, up: bool = True) -> str:
    op = ">=" if up else "<="
    return (
        f"CASE WHEN {col} IS NULL OR isnan({col}) THEN NULL WHEN {col} {op} {c} THEN 100 WHEN {col} {op} {b} THEN 60 "
        f"WHEN {col} {op} {a} THEN 30 ELSE 0 END"
    )


def _hazard_cte(source: str, name: str, keys: str = "location_id, forecast_date") -> str:
    return f"""
{name} AS (
  SELECT *, CASE WHEN rain_points IS NULL OR wind_points IS NULL OR heat_points IS NULL OR cold_points IS NULL
                 THEN NULL ELSE greatest(rain_points, wind_points, heat_points, cold_points) END AS hazard
  FROM (SELECT {keys}, precipitation_mm, wind_max_kmh, temp_max_c, temp_min_c,
               {_points('precipitation_mm', '1', '5', '15')} AS rain_points,
               {_points('wind_max_kmh', '25', '40', '60')} AS wind_points,
               {_points('temp_max_c', '32', '36', '40')} AS heat_points,
               {_points('temp_min_c', '2', '-3', '-10', up=False)} AS cold_points
        FROM {source}))"""


def _mart_ctes(as_of: str, suffix: str = "", tasks: str = "stg_tasks") -> str:
    s = suffix
    return f"""{_latest_cte(as_of, 'latest' + s)},
{_hazard_cte('latest' + s, 'hazard' + s)},
placed{s} AS (
  SELECT t.*, l.city, l.country, l.timezone, l.location_id IS NULL AS is_orphan,
         CAST(timezone(l.timezone, t.scheduled_at) AS DATE) AS scheduled_local_date,
         CASE WHEN t.category IN {OUTDOOR} THEN 'outdoor' WHEN t.category IN {INDOOR} THEN 'indoor' ELSE 'mixed' END AS exposure,
         CASE WHEN t.category IN {OUTDOOR} THEN 100 WHEN t.category IN {INDOOR} THEN 0 ELSE 50 END AS sensitivity
  FROM {tasks} t LEFT JOIN stg_locations l ON l.location_id = t.location_id),
weathered{s} AS (
  SELECT p.*, h.precipitation_mm, h.wind_max_kmh, h.temp_max_c, h.temp_min_c, h.hazard,
    CASE WHEN NOT coalesce(p.state = 'assigned' AND p.scheduled_at > {as_of}, false) THEN 'not_upcoming'
         WHEN p.sensitivity = 0 THEN 'not_sensitive'
         WHEN p.is_orphan OR p.timezone IS NULL THEN 'unknown_location'
         WHEN h.hazard IS NULL THEN 'no_forecast'
         ELSE 'scored' END AS risk_status
  FROM placed{s} p LEFT JOIN hazard{s} h
    ON h.location_id = p.location_id AND h.forecast_date = p.scheduled_local_date),
mart{s} AS (
  SELECT {_TASK_COLS}, city, country, timezone, is_orphan, scheduled_local_date, exposure,
         CAST(sensitivity AS INTEGER) AS sensitivity,
         precipitation_mm, wind_max_kmh, temp_max_c, temp_min_c, risk_status, weather_risk_score,
         CASE WHEN weather_risk_score IS NULL THEN 'unknown' WHEN weather_risk_score >= 60 THEN 'high'
              WHEN weather_risk_score >= 30 THEN 'medium' ELSE 'low' END AS weather_risk_label,
         {as_of} AS scored_as_of
  FROM (SELECT *, CAST(CASE risk_status WHEN 'not_sensitive' THEN 0
                                        WHEN 'scored' THEN hazard * sensitivity // 100 END AS INTEGER)
                  AS weather_risk_score
        FROM weathered{s}))"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_BASE = _with(STAGING_CTES, FORECAST_CTES)
_MART = _with(STAGING_CTES, FORECAST_CTES, _mart_ctes(AS_OF))

STG_TASKS_SQL = _with(STAGING_CTES) + "SELECT * FROM stg_tasks"
STG_LOCATIONS_SQL = _with(STAGING_CTES) + "SELECT * FROM stg_locations"
UPCOMING_TASKS_SQL = (
    _with(STAGING_CTES) + f"SELECT * FROM stg_tasks WHERE state = 'assigned' AND scheduled_at > {AS_OF}"
)
TASK_EXPOSURE_SQL = _MART + "SELECT task_id, category, exposure, sensitivity FROM mart"
TASK_LOCAL_DATES_SQL = _MART + (
    "SELECT task_id, location_id, timezone, scheduled_at, CAST(timezone('UTC', scheduled_at) AS DATE) AS scheduled_utc_date, "
    "scheduled_local_date FROM placed"
)
ATTACH_LOCATIONS_SQL = _with(STAGING_CTES) + (
    f"SELECT t.*, l.city, l.country, l.lat, l.lng, l.timezone, l.location_id IS NULL AS is_orphan "
    f"FROM stg_tasks t LEFT JOIN stg_locations l ON l.location_id = t.location_id"
)
ORPHAN_TASKS_SQL = _with(STAGING_CTES) + (
    "SELECT task_id, location_id, state, scheduled_at FROM stg_tasks t "
    "WHERE NOT EXISTS (SELECT 1 FROM stg_locations l WHERE l.location_id = t.location_id)"
)
PARSE_FORECASTS_SQL = _BASE + "SELECT * FROM parsed"
REJECTED_RESPONSES_SQL = _BASE + (
    "SELECT response_id, location_id, fetched_at, http_status, attempts, error, reason FROM cls WHERE reason IS NOT NULL"
)
LATEST_FORECASTS_SQL = _with(STAGING_CTES, FORECAST_CTES, _latest_cte(AS_OF)) + "SELECT * FROM latest"
LOCATION_DAY_HAZARD_SQL = _with(STAGING_CTES, FORECAST_CTES, _latest_cte(AS_OF), _hazard_cte("latest", "hazard")) + (
    "SELECT * FROM hazard"
)
ATTACH_FORECASTS_SQL = _MART + (
    "SELECT p.task_id, p.location_id, p.scheduled_local_date, l.response_id, l.fetched_at, l.precipitation_mm, "
    "l.wind_max_kmh, l.temp_max_c, l.temp_min_c FROM placed p LEFT JOIN latest l "
    "ON l.location_id = p.location_id AND l.forecast_date = p.scheduled_local_date"
)
TASK_RISK_MART_SQL = _MART + "SELECT * FROM mart"
RISK_STATUS_SUMMARY_SQL = _MART + (
    "SELECT risk_status, weather_risk_label, count(*) AS tasks FROM mart GROUP BY ALL"
)
_LABEL_COUNTS = (
    "count(*) FILTER (WHERE weather_risk_label = 'high') AS high, "
    "count(*) FILTER (WHERE weather_risk_label = 'medium') AS medium, "
    "count(*) FILTER (WHERE weather_risk_label = 'low') AS low, "
    "count(*) FILTER (WHERE weather_risk_label = 'unknown') AS unknown"
)
RISK_BY_LOCATION_DAY_SQL = _MART + (
    "SELECT location_id, scheduled_local_date, count(*) AS upcoming, count(*) FILTER (WHERE risk_status = 'scored') AS scored, "
    f"{_LABEL_COUNTS}, CAST(coalesce(sum(CAST(budget AS DECIMAL(18,2))) FILTER (WHERE weather_risk_label = 'high'), 0) "
    "AS DECIMAL(18,2)) AS budget_high FROM mart WHERE risk_status <> 'not_upcoming' GROUP BY ALL"
)
RISK_BY_LEAD_TIME_SQL = _MART + (
    f"SELECT CAST((epoch_us(scheduled_at) - epoch_us({AS_OF})) // 86400000000 AS BIGINT) AS lead_days, count(*) AS upcoming, "
    f"count(*) FILTER (WHERE risk_status = 'scored') AS scored, {_LABEL_COUNTS}, "
    "CAST(coalesce(sum(CAST(budget AS DECIMAL(18,2))) FILTER (WHERE weather_risk_label = 'high'), 0) AS DECIMAL(18,2)) "
    "AS budget_high FROM mart WHERE risk_status <> 'not_upcoming' GROUP BY 1"
)
LOCATION_RISK_OUTLOOK_SQL = _MART + (
    "SELECT c.location_id, c.city, c.country, c.timezone, CAST(c.day_offset AS INTEGER) AS day_offset, c.outlook_date, "
    "h.rain_points, h.wind_points, h.heat_points, h.cold_points, h.hazard, coalesce(w.tasks, 0) AS outdoor_tasks, "
    "CAST(coalesce(w.budget, 0) AS DECIMAL(18,2)) AS outdoor_budget FROM ("
    "SELECT location_id, city, country, timezone, day_offset, "
    f"CAST(CAST(timezone(timezone, {AS_OF}) AS DATE) + CAST(day_offset AS INTEGER) AS DATE) AS outlook_date FROM ("
    "SELECT location_id, city, country, timezone, unnest(range(14)) AS day_offset FROM stg_locations "
    "WHERE timezone IS NOT NULL)) c "
    "LEFT JOIN hazard h ON h.location_id = c.location_id AND h.forecast_date = c.outlook_date "
    "LEFT JOIN (SELECT location_id, scheduled_local_date, count(*) AS tasks, sum(CAST(budget AS DECIMAL(18,2))) AS budget "
    "FROM mart WHERE risk_status <> 'not_upcoming' AND exposure = 'outdoor' AND scheduled_local_date IS NOT NULL "
    "GROUP BY ALL) w ON w.location_id = c.location_id AND w.scheduled_local_date = c.outlook_date"
)
COUNTRY_DAILY_RISK_SQL = _MART + (
    f"SELECT country, scheduled_local_date, count(*) AS upcoming, count(DISTINCT location_id) AS locations, {_LABEL_COUNTS} "
    "FROM mart WHERE risk_status <> 'not_upcoming' GROUP BY ALL"
)
RISK_BY_CATEGORY_SQL = _MART + (
    "SELECT category, weather_risk_label, any_value(exposure) AS exposure, count(*) AS tasks, "
    "avg(weather_risk_score) AS avg_score FROM mart WHERE risk_status <> 'not_upcoming' GROUP BY category, weather_risk_label"
)
BUDGET_AT_RISK_SQL = _MART + (
    "SELECT country, weather_risk_label, count(*) AS tasks, "
    "CAST(coalesce(sum(CAST(budget AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS budget_total, "
    "count(*) FILTER (WHERE budget IS NULL) AS budget_null FROM mart WHERE risk_status <> 'not_upcoming' GROUP BY ALL"
)
TOP_RISK_TASKS_PER_CITY_SQL = _MART + (
    "SELECT location_id, city, CAST(rank AS INTEGER) AS rank, task_id, weather_risk_score, budget, scheduled_local_date FROM ("
    "SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY weather_risk_score DESC, budget DESC NULLS LAST, "
    "task_id ASC) AS rank FROM mart WHERE risk_status = 'scored') WHERE rank <= 5"
)
HIGH_RISK_ALERTS_SQL = _MART + (
    "SELECT m.task_id, m.title, m.category, m.location_id, m.city, m.timezone, m.scheduled_at, m.scheduled_local_date, "
    "m.weather_risk_score, CASE greatest(h.rain_points, h.wind_points, h.heat_points, h.cold_points) "
    "WHEN h.rain_points THEN 'rain' WHEN h.wind_points THEN 'wind' WHEN h.heat_points THEN 'heat' ELSE 'cold' END AS driver "
    "FROM mart m LEFT JOIN hazard h ON h.location_id = m.location_id AND h.forecast_date = m.scheduled_local_date "
    "WHERE m.weather_risk_label = 'high'"
)
LOCAL_DATE_ROLLOVERS_SQL = _MART + (
    "SELECT task_id, location_id, timezone, scheduled_at, CAST(timezone('UTC', scheduled_at) AS DATE) AS scheduled_utc_date, "
    "scheduled_local_date, CAST(scheduled_local_date - CAST(timezone('UTC', scheduled_at) AS DATE) AS INTEGER) AS day_shift "
    f"FROM placed WHERE state = 'assigned' AND scheduled_at > {AS_OF} AND scheduled_local_date IS NOT NULL "
    "AND scheduled_local_date <> CAST(timezone('UTC', scheduled_at) AS DATE)"
)
RISK_LABEL_CHANGES_SQL = _with(STAGING_CTES, FORECAST_CTES, _mart_ctes(FROM_AS_OF, "_a"), _mart_ctes(AS_OF, "_b")) + (
    "SELECT a.task_id, a.risk_status AS old_status, b.risk_status AS new_status, a.weather_risk_score AS old_score, "
    "b.weather_risk_score AS new_score, a.weather_risk_label AS old_label, b.weather_risk_label AS new_label "
    "FROM mart_a a JOIN mart_b b USING (task_id) WHERE a.risk_status IS DISTINCT FROM b.risk_status "
    "OR a.weather_risk_score IS DISTINCT FROM b.weather_risk_score OR a.weather_risk_label IS DISTINCT FROM b.weather_risk_label"
)
PREVIEW_MART_SQL = _MART + "SELECT * FROM mart ORDER BY task_id LIMIT 10"
MART_ROW_CHECK_SQL = _MART + (
    "SELECT mart_rows, distinct_tasks, duplicate_keys, mart_rows = distinct_tasks AND duplicate_keys = 0 AS ok FROM ("
    "SELECT (SELECT count(*) FROM mart) AS mart_rows, (SELECT count(DISTINCT task_id) FROM raw_tasks) AS distinct_tasks, "
    "(SELECT count(*) FROM (SELECT task_id FROM mart GROUP BY task_id HAVING count(*) > 1)) AS duplicate_keys)"
)
FORECAST_COVERAGE_GAPS_SQL = _MART + (
    "SELECT g.location_id, g.scheduled_local_date, g.tasks, l.location_id IS NOT NULL AS has_forecast_row, "
    "(SELECT max(fetched_at) FROM parsed p WHERE p.location_id = g.location_id AND p.fetched_at <= "
    f"{AS_OF}) AS latest_fetched_at FROM (SELECT location_id, scheduled_local_date, count(*) AS tasks FROM mart "
    "WHERE risk_status = 'no_forecast' GROUP BY ALL) g LEFT JOIN latest l ON l.location_id = g.location_id "
    "AND l.forecast_date = g.scheduled_local_date"
)
FORECAST_REQUESTS_SQL = _with(STAGING_CTES) + (
    f"SELECT location_id, lat, lng, timezone, 16 AS forecast_days, {AS_OF} AS fetched_at FROM stg_locations l "
    "WHERE timezone IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL AND EXISTS (SELECT 1 FROM stg_tasks t "
    f"WHERE t.location_id = l.location_id AND t.state = 'assigned' AND t.scheduled_at > {AS_OF})"
)
STALE_FORECAST_LOCATIONS_SQL = _BASE + (
    "SELECT location_id, timezone, last_good_fetched_at, "
    f"CAST((epoch_us({AS_OF}) - epoch_us(last_good_fetched_at)) // 3600000000 AS BIGINT) AS age_hours, upcoming_tasks "
    "FROM (SELECT l.location_id, l.timezone, "
    f"(SELECT max(fetched_at) FROM parsed p WHERE p.location_id = l.location_id AND p.fetched_at <= {AS_OF}) AS last_good_fetched_at, "
    f"(SELECT count(*) FROM stg_tasks t WHERE t.location_id = l.location_id AND t.state = 'assigned' AND t.scheduled_at > {AS_OF}) "
    "AS upcoming_tasks FROM stg_locations l WHERE timezone IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL) "
    f"WHERE upcoming_tasks > 0 AND (last_good_fetched_at IS NULL OR epoch_us({AS_OF}) - epoch_us(last_good_fetched_at) > "
    "CAST(108000000000 AS BIGINT))"
)
FETCH_OUTCOMES_BY_DAY_SQL = _BASE + (
    "SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, coalesce(reason, 'ok') AS outcome, count(*) AS responses, "
    "count(*) FILTER (WHERE attempts > 1) AS retried, count(DISTINCT location_id) AS locations FROM cls GROUP BY ALL"
)
LOCATIONS_FAILING_FETCH_SQL = _BASE + (
    "SELECT location_id, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, count(*) AS responses, "
    "list_sort(list_distinct(list(reason))) AS reasons, max(fetched_at) AS last_fetched_at FROM cls GROUP BY ALL "
    "HAVING count(*) FILTER (WHERE reason IS NULL) = 0"
)
LATE_LANDED_RESPONSES_SQL = (
    "WITH resp AS (SELECT DISTINCT * FROM forecast_responses) "
    "SELECT r.response_id, r.location_id, r.fetched_at, r.landed_at, "
    "CAST((epoch_us(r.landed_at) - epoch_us(r.fetched_at)) // 60000000 AS BIGINT) AS delay_minutes, "
    "EXISTS (SELECT 1 FROM resp o WHERE o.location_id = r.location_id AND o.fetched_at > r.fetched_at "
    "AND o.landed_at < r.landed_at) AS overtaken FROM resp r "
    "WHERE epoch_us(r.landed_at) - epoch_us(r.fetched_at) > CAST(3600000000 AS BIGINT)"
)
_REVISIONS = (
    "SELECT * FROM (SELECT location_id, forecast_date, fetched_at, "
    "lag(fetched_at) OVER w AS previous_fetched_at, "
    "CAST(forecast_date - CAST(timezone('UTC', fetched_at) AS DATE) AS INTEGER) AS lead_days, "
    "precipitation_mm - lag(precipitation_mm) OVER w AS precipitation_change, "
    "wind_max_kmh - lag(wind_max_kmh) OVER w AS wind_change, "
    "temp_max_c - lag(temp_max_c) OVER w AS temp_max_change, "
    "temp_min_c - lag(temp_min_c) OVER w AS temp_min_change "
    "FROM (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY location_id, forecast_date, fetched_at "
    "ORDER BY response_id DESC) AS rn FROM parsed) WHERE rn = 1) "
    "WINDOW w AS (PARTITION BY location_id, forecast_date ORDER BY fetched_at)) WHERE previous_fetched_at IS NOT NULL"
)

FORECAST_REVISIONS_SQL = _BASE + _REVISIONS
FORECAST_STABILITY_BY_LEAD_SQL = _BASE + (
    "SELECT lead_days, count(*) AS revisions, avg(abs(precipitation_change)) AS mean_abs_precipitation_change, "
    "avg(abs(wind_change)) AS mean_abs_wind_change, avg(abs(temp_max_change)) AS mean_abs_temp_max_change, "
    f"avg(abs(temp_min_change)) AS mean_abs_temp_min_change FROM ({_REVISIONS}) GROUP BY lead_days"
)

# -- checks ------------------------------------------------------------------------------------

DUPLICATE_TASK_IDS_SQL = (
    "SELECT task_id, count(*) AS row_count, count(DISTINCT posted_at) AS versions, min(posted_at) AS first_posted_at, "
    "max(posted_at) AS last_posted_at FROM raw_tasks WHERE task_id IS NOT NULL GROUP BY task_id HAVING count(*) > 1"
)
DUPLICATE_LOCATION_IDS_SQL = (
    "SELECT location_id, count(*) AS row_count FROM raw_locations WHERE location_id IS NOT NULL "
    "GROUP BY location_id HAVING count(*) > 1"
)
MISSING_REQUIRED_FIELDS_SQL = _with(STAGING_CTES) + " UNION ALL ".join(
    f"SELECT task_id, '{c}' AS column_name FROM stg_tasks WHERE {c} IS NULL"
    for c in ("title", "category", "location_id", "posted_at", "state", "budget")
)
UNACCEPTED_VALUES_SQL = _with(STAGING_CTES) + (
    "SELECT 'stg_tasks' AS table_name, 'state' AS column_name, state AS value, count(*) AS row_count FROM stg_tasks "
    "WHERE state NOT IN ('open', 'assigned', 'completed', 'cancelled') GROUP BY state UNION ALL "
    "SELECT 'stg_tasks', 'category', category, count(*) FROM stg_tasks "
    f"WHERE category NOT IN {ALL_CATEGORIES} GROUP BY category UNION ALL "
    "SELECT 'stg_locations', 'country', country, count(*) FROM stg_locations "
    "WHERE country NOT IN ('AU', 'US', 'GB') GROUP BY country"
)
DANGLING_LOCATION_REFS_SQL = _with(STAGING_CTES) + (
    "SELECT location_id, count(*) AS task_count FROM stg_tasks t WHERE location_id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM stg_locations l WHERE l.location_id = t.location_id) GROUP BY location_id"
)
LIFECYCLE_VIOLATIONS_SQL = _with(STAGING_CTES) + " UNION ALL ".join(
    f"SELECT task_id, state, '{rule}' AS rule FROM stg_tasks WHERE {cond}"
    for rule, cond in [
        ("open_with_timestamps", "state = 'open' AND (assigned_at IS NOT NULL OR scheduled_at IS NOT NULL)"),
        ("assigned_missing_timestamps", "state = 'assigned' AND (assigned_at IS NULL OR scheduled_at IS NULL)"),
        ("completed_missing_timestamps", "state = 'completed' AND (assigned_at IS NULL OR scheduled_at IS NULL)"),
        ("assigned_before_posted", "assigned_at < posted_at"),
        ("scheduled_before_assigned", "scheduled_at < assigned_at"),
        ("assigned_after_as_of", f"assigned_at > {AS_OF}"),
        ("completed_future_schedule", f"state = 'completed' AND scheduled_at > {AS_OF}"),
    ]
)
INVALID_LOCATION_ZONES_SQL = _with(STAGING_CTES) + (
    "SELECT r.location_id, r.timezone, (SELECT count(*) FROM stg_tasks t WHERE t.location_id = r.location_id "
    f"AND t.state = 'assigned' AND t.scheduled_at > {AS_OF}) AS upcoming_tasks FROM raw_locations r "
    "WHERE r.timezone IS NULL OR r.timezone NOT IN (SELECT name FROM zones)"
)
FORECAST_ZONE_MISMATCH_SQL = _BASE + (
    "SELECT response_id, location_id, fetched_at, body_timezone, location_timezone FROM cls WHERE http_status = 200 "
    "AND is_obj AND body_timezone IS NOT NULL AND (location_timezone IS NULL OR body_timezone <> location_timezone)"
)
FORECAST_VALUE_CHECKS_SQL = _BASE + " UNION ALL ".join(
    f"SELECT response_id, location_id, forecast_date, '{rule}' AS rule FROM parsed WHERE {cond}"
    for rule, cond in [
        ("negative_precipitation", "precipitation_mm < 0"),
        ("negative_wind", "wind_max_kmh < 0"),
        ("min_above_max", "temp_min_c > temp_max_c"),
        ("implausible_temperature", "temp_max_c < -60 OR temp_max_c > 60 OR temp_min_c < -60 OR temp_min_c > 60"),
    ]
)
RESPONSE_REPLAYS_SQL = (
    "SELECT response_id, count(*) AS row_count, count(DISTINCT (location_id, fetched_at, http_status, attempts, body, error, "
    "landed_at)) = 1 AS identical FROM forecast_responses GROUP BY response_id HAVING count(*) > 1"
)
BUDGET_OUT_OF_RANGE_SQL = _with(STAGING_CTES) + (
    "SELECT task_id, category, budget, CASE WHEN budget <= 0 THEN 'not_positive' ELSE 'outside_range' END AS problem "
    "FROM stg_tasks t LEFT JOIN (VALUES ('Gardening', 80, 300), ('Roof Cleaning', 200, 600), ('Lawn Mowing', 60, 180), "
    "('Pool Cleaning', 80, 200), ('Exterior Painting', 400, 1500), ('Tax Return', 150, 500), ('Online Tutoring', 30, 100), "
    "('Graphic Design', 100, 500), ('Bookkeeping', 100, 400), ('Photography', 200, 800), ('Event Setup', 150, 600), "
    "('Moving & Removals', 200, 1000), ('Cleaning', 100, 400)) AS r(cat, lo, hi) ON r.cat = t.category "
    "WHERE budget IS NOT NULL AND (budget <= 0 OR budget < r.lo OR budget > r.hi)"
)
LOAD_AUDIT_SQL = _with(STAGING_CTES) + (
    "SELECT 'raw_tasks' AS table_name, count(*) AS rows, count(DISTINCT task_id) AS distinct_task_ids, "
    "count(*) FILTER (WHERE task_id IS NULL) AS null_task_ids, "
    "count(*) - count(DISTINCT task_id) - count(*) FILTER (WHERE task_id IS NULL) AS extra_rows FROM raw_tasks UNION ALL "
    "SELECT 'stg_tasks', count(*), count(DISTINCT task_id), count(*) FILTER (WHERE task_id IS NULL), "
    "count(*) - count(DISTINCT task_id) - count(*) FILTER (WHERE task_id IS NULL) FROM stg_tasks"
)
LOAD_RAW_TASKS_SQL = (
    "SELECT count(*) AS rows, count(DISTINCT task_id) AS distinct_task_ids, "
    "count(*) FILTER (WHERE task_id IS NULL) AS null_task_ids FROM raw_tasks"
)
DUPLICATE_TASK_VERSIONS_SQL = (
    f"WITH v AS (SELECT DISTINCT {_TASK_COLS} FROM raw_tasks WHERE task_id IS NOT NULL), "
    f"r AS (SELECT *, CAST(row_number() OVER (PARTITION BY task_id ORDER BY {_ORDER}) AS INTEGER) AS version_rank, "
    "count(*) OVER (PARTITION BY task_id) AS n FROM v) "
    "SELECT r.task_id, r.version_rank, r.posted_at, r.state, r.scheduled_at, r.version_rank = 1 AS kept, "
    "r.state IS DISTINCT FROM k.state AS state_changed FROM r JOIN r k ON k.task_id = r.task_id AND k.version_rank = 1 "
    "WHERE r.n > 1"
)
SUPERSEDED_UPCOMING_VERSIONS_SQL = (
    f"WITH r AS (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY {_ORDER}) AS rk FROM raw_tasks "
    "WHERE task_id IS NOT NULL), k AS (SELECT * FROM r WHERE rk = 1 AND NOT coalesce(state = 'assigned' AND "
    f"scheduled_at > {AS_OF}, false)), s AS (SELECT task_id, posted_at, scheduled_at, row_number() OVER "
    f"(PARTITION BY task_id ORDER BY rk) AS best FROM r WHERE rk > 1 AND state = 'assigned' AND scheduled_at > {AS_OF}) "
    "SELECT k.task_id, k.state AS kept_state, k.posted_at AS kept_posted_at, s.posted_at AS stale_posted_at, "
    "s.scheduled_at AS stale_scheduled_at FROM k JOIN s ON s.task_id = k.task_id AND s.best = 1"
)
PUBLISH_STAGING_VIEWS_SQL = _with(STAGING_CTES) + (
    "SELECT 'stg_tasks' AS view_name, count(*) AS rows FROM stg_tasks UNION ALL "
    "SELECT 'stg_locations', count(*) FROM stg_locations"
)
LOAD_FORECASTS_SQL = _BASE + (
    "SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, count(*) AS responses, "
    "count(*) FILTER (WHERE reason IS NULL) AS good, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, "
    "coalesce(sum(n_days) FILTER (WHERE reason IS NULL), 0) AS forecast_rows FROM cls GROUP BY ALL"
)
RELOAD_FETCH_DAY_SQL = _BASE + "SELECT * FROM parsed WHERE fetch_date = DATE '2026-10-24'"
STREAM_FETCH_OUTCOMES_HOURLY_SQL = _BASE + (
    "SELECT date_trunc('hour', timezone('UTC', fetched_at)) AT TIME ZONE 'UTC' AS hour, coalesce(reason, 'ok') AS outcome, "
    "count(*) AS responses FROM cls GROUP BY ALL"
)

FORECAST_ACCURACY_BY_LEAD_SQL = _BASE + """, observed AS (
  SELECT * FROM weather_observations
  QUALIFY row_number() OVER (PARTITION BY location_id, observed_date ORDER BY recorded_at DESC NULLS LAST, observation_id DESC) = 1
), compared AS (
  SELECT date_diff('day', f.fetch_date, f.forecast_date) AS lead_days, v.variable, v.forecast, v.observed
  FROM parsed f JOIN observed o ON f.location_id = o.location_id AND f.forecast_date = o.observed_date,
  LATERAL (VALUES ('precipitation_mm', f.precipitation_mm, o.precipitation_mm), ('wind_max_kmh', f.wind_max_kmh, o.wind_max_kmh),
    ('temp_max_c', f.temp_max_c, o.temp_max_c), ('temp_min_c', f.temp_min_c, o.temp_min_c)) v(variable, forecast, observed)
)
SELECT lead_days, variable, count(*) AS pairs, avg(forecast) AS mean_forecast, avg(observed) AS mean_observed,
  avg(abs(forecast - observed)) AS mean_absolute_error
FROM compared WHERE isfinite(forecast) AND isfinite(observed) GROUP BY ALL"""


RESCHEDULE_SUGGESTIONS_SQL = _MART + """, choices AS (
  SELECT m.task_id, h.forecast_date, h.hazard * m.sensitivity // 100 AS score
  FROM mart m JOIN hazard h ON h.location_id = m.location_id AND h.forecast_date > m.scheduled_local_date
  WHERE h.hazard * m.sensitivity // 100 < 30)
SELECT task_id, location_id, scheduled_local_date, weather_risk_score, forecast_date AS suggested_date, score AS suggested_score
FROM mart LEFT JOIN choices USING (task_id) WHERE weather_risk_label IN ('medium', 'high')
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY forecast_date) = 1"""

_HISTORY = """
history AS (
  SELECT *, lead(state) OVER w AS next_state, lead(changed_at) OVER w AS next_at
  FROM (SELECT DISTINCT * FROM task_state_changes WHERE changed_at IS NOT NULL)
  WINDOW w AS (PARTITION BY task_id ORDER BY changed_at, change_id))"""
_BOOKINGS = _with(
    STAGING_CTES,
    FORECAST_CTES,
    _HISTORY,
    """
cutoffs AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-10-18 06:00:00+00', TIMESTAMPTZ '2026-10-25 06:00:00+00', INTERVAL 24 HOUR)) AS as_of),
known AS (
  SELECT * FROM cutoffs JOIN parsed ON fetched_at <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, location_id, forecast_date ORDER BY fetched_at DESC, response_id DESC) = 1)""",
    _hazard_cte("known", "hazard", "as_of, location_id, forecast_date"),
    f"""
booked AS (
  SELECT c.as_of, t.task_id, t.category, t.location_id, b.scheduled_at, b.next_state, l.timezone,
         CASE WHEN t.category IN {OUTDOOR} THEN 100 WHEN t.category IN {INDOOR} THEN 0 ELSE 50 END AS sensitivity
  FROM cutoffs c JOIN history b ON b.changed_at <= c.as_of AND (b.next_at IS NULL OR b.next_at > c.as_of)
  JOIN stg_tasks t ON t.task_id = b.task_id LEFT JOIN stg_locations l ON l.location_id = t.location_id
  WHERE b.state = 'assigned' AND b.scheduled_at > c.as_of),
scored AS (
  SELECT b.*, CAST(CASE WHEN sensitivity = 0 THEN 0 ELSE hazard * sensitivity // 100 END AS INTEGER) AS weather_risk_score,
         CASE WHEN weather_risk_score IS NULL THEN 'unknown' WHEN weather_risk_score >= 60 THEN 'high'
              WHEN weather_risk_score >= 30 THEN 'medium' ELSE 'low' END AS weather_risk_label
  FROM booked b LEFT JOIN hazard h ON h.as_of = b.as_of AND h.location_id = b.location_id
    AND h.forecast_date = CAST(timezone(b.timezone, b.scheduled_at) AS DATE))""",
)
BACKTEST_RISK_LABELS_SQL = _BOOKINGS + """SELECT as_of, weather_risk_label, count(*) AS tasks,
  count(*) FILTER (WHERE next_state = 'cancelled') AS cancelled, count(*) FILTER (WHERE next_state = 'assigned') AS moved,
  count(*) FILTER (WHERE next_state = 'completed') AS completed,
  count(*) FILTER (WHERE next_state IS NULL OR next_state NOT IN ('cancelled', 'assigned', 'completed')) AS other,
  (cancelled + moved) / tasks AS disruption_rate
FROM scored GROUP BY ALL"""
CANCELLED_AFTER_HIGH_RISK_SQL = _BOOKINGS + """, first_high AS (
  SELECT * FROM scored WHERE weather_risk_label = 'high' QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY as_of) = 1)
SELECT f.task_id, f.category, f.location_id, f.as_of AS first_high_at, f.scheduled_at, f.weather_risk_score,
  min(c.changed_at) AS cancelled_at
FROM first_high f JOIN task_state_changes c ON c.task_id = f.task_id AND c.state = 'cancelled' AND c.changed_at > f.as_of
GROUP BY ALL"""
HAZARD_THRESHOLD_CALIBRATION_SQL = _with(
    STAGING_CTES,
    _HISTORY,
    """
observed AS (
  SELECT *, observed_date AS forecast_date FROM weather_observations
  QUALIFY row_number() OVER (PARTITION BY location_id, observed_date ORDER BY recorded_at DESC NULLS LAST, observation_id DESC) = 1)""",
    _hazard_cte("observed", "hazard"),
) + f"""SELECT exposure, variable, points, count(*) AS bookings, count(*) FILTER (WHERE next_state <> 'completed') AS disrupted,
  disrupted / bookings AS disruption_rate
FROM (
  SELECT b.next_state, v.variable, v.points,
         CASE WHEN t.category IN {OUTDOOR} THEN 'outdoor' WHEN t.category IN {INDOOR} THEN 'indoor' ELSE 'mixed' END AS exposure
  FROM history b JOIN stg_tasks t ON t.task_id = b.task_id JOIN stg_locations l ON l.location_id = t.location_id
  JOIN hazard h ON h.location_id = l.location_id AND h.forecast_date = CAST(timezone(l.timezone, b.scheduled_at) AS DATE),
  LATERAL (VALUES ('rain', h.rain_points), ('wind', h.wind_points), ('heat', h.heat_points), ('cold', h.cold_points)) v(variable, points)
  WHERE b.state = 'assigned' AND b.next_state IN ('completed', 'cancelled', 'assigned'))
WHERE points IS NOT NULL GROUP BY exposure, variable, points"""

TASK_HISTORY_SQL = _with(
    STAGING_CTES,
    _HISTORY,
    """
standing AS (
  SELECT task_id, 'open' AS state, NULL AS scheduled_at, NULL AS valid_from FROM stg_tasks
  UNION ALL
  SELECT task_id, state, scheduled_at, changed_at FROM history
  WHERE next_at IS DISTINCT FROM changed_at AND task_id IN (SELECT task_id FROM stg_tasks)),
compared AS (
  SELECT *, lag(state) OVER w AS state_before, lag(scheduled_at) OVER w AS scheduled_before
  FROM standing WINDOW w AS (PARTITION BY task_id ORDER BY valid_from NULLS FIRST))""",
) + """SELECT task_id, CAST(row_number() OVER w AS INTEGER) AS period, state, scheduled_at, valid_from, lead(valid_from) OVER w AS valid_to
FROM compared
WHERE valid_from IS NULL OR state IS DISTINCT FROM state_before OR scheduled_at IS DISTINCT FROM scheduled_before
WINDOW w AS (PARTITION BY task_id ORDER BY valid_from NULLS FIRST)"""

SCORE_BOOKINGS_WHEN_MADE_SQL = _with(
    STAGING_CTES,
    FORECAST_CTES,
    _HISTORY,
    f"""
booked AS (
  SELECT b.change_id, b.task_id, b.changed_at AS booked_at, b.scheduled_at, b.next_state, l.location_id, l.timezone,
         CAST(timezone(l.timezone, b.scheduled_at) AS DATE) AS work_date,
         CASE WHEN t.category IN {OUTDOOR} THEN 100 WHEN t.category IN {INDOOR} THEN 0 ELSE 50 END AS sensitivity
  FROM history b JOIN stg_tasks t ON t.task_id = b.task_id LEFT JOIN stg_locations l ON l.location_id = t.location_id
  WHERE b.state = 'assigned' AND b.scheduled_at IS NOT NULL),
known AS (
  SELECT b.change_id, p.* FROM booked b
  JOIN parsed p ON p.location_id = b.location_id AND p.forecast_date = b.work_date AND p.fetched_at <= b.booked_at
  QUALIFY row_number() OVER (PARTITION BY b.change_id ORDER BY p.fetched_at DESC, p.response_id DESC) = 1)""",
    _hazard_cte("known", "hazard", "change_id, fetched_at"),
) + """SELECT change_id, task_id, booked_at, scheduled_at, fetched_at AS forecast_fetched_at,
  CASE WHEN scheduled_at <= booked_at THEN 'not_upcoming' WHEN sensitivity = 0 THEN 'not_sensitive'
       WHEN timezone IS NULL THEN 'unknown_location' WHEN hazard IS NULL THEN 'no_forecast' ELSE 'scored' END AS risk_status,
  CAST(CASE risk_status WHEN 'not_sensitive' THEN 0 WHEN 'scored' THEN hazard * sensitivity // 100 END AS INTEGER) AS weather_risk_score,
  CASE WHEN weather_risk_score IS NULL THEN 'unknown' WHEN weather_risk_score >= 60 THEN 'high'
       WHEN weather_risk_score >= 30 THEN 'medium' ELSE 'low' END AS weather_risk_label,
  CASE WHEN next_state IN ('completed', 'cancelled') THEN next_state WHEN next_state = 'assigned' THEN 'moved' ELSE 'other' END AS outcome
FROM booked LEFT JOIN hazard USING (change_id)"""

_DISTANCES = """
usable AS (
  SELECT location_id, radians(lat) AS lat, radians(lng) AS lng FROM stg_locations
  WHERE NOT isnan(lat) AND NOT isnan(lng) AND abs(lat) <= 90 AND abs(lng) <= 180),
distances AS (
  SELECT a.location_id AS a, b.location_id AS b,
         2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2))) AS km
  FROM usable a JOIN usable b ON a.location_id <> b.location_id)"""

HAZARD_AREAS_SQL = (
    _with(STAGING_CTES, FORECAST_CTES, _mart_ctes(AS_OF), _DISTANCES).replace("WITH ", "WITH RECURSIVE ", 1)
    + f""", days AS ({RISK_BY_LOCATION_DAY_SQL.removeprefix(_MART)}),
members AS (SELECT forecast_date, location_id, hazard FROM hazard WHERE hazard >= 60),
neighbours AS (
  SELECT m.forecast_date, a, b FROM distances JOIN members m ON m.location_id = a
  JOIN members n ON n.location_id = b AND n.forecast_date = m.forecast_date WHERE km <= 25),
reached AS (
  SELECT forecast_date, location_id, location_id AS other FROM members
  UNION
  SELECT r.forecast_date, r.location_id, n.b FROM reached r JOIN neighbours n ON n.forecast_date = r.forecast_date AND n.a = r.other),
areas AS (SELECT forecast_date, location_id, min(other) AS area_id FROM reached GROUP BY ALL)
SELECT forecast_date, area_id, count(*) AS locations, max(hazard) AS max_hazard,
       CAST(coalesce(sum(high), 0) AS BIGINT) AS high_risk_tasks, coalesce(sum(budget_high), 0) AS budget_high
FROM areas JOIN members USING (forecast_date, location_id)
LEFT JOIN days ON days.location_id = areas.location_id AND scheduled_local_date = forecast_date GROUP BY ALL"""
)

SCORE_FROM_NEARBY_FORECASTS_SQL = _with(STAGING_CTES, FORECAST_CTES, _mart_ctes(AS_OF), _DISTANCES) + """, donors AS (
  SELECT m.task_id, d.b, d.km, h.hazard FROM mart m JOIN distances d ON d.a = m.location_id AND d.km <= 50
  JOIN hazard h ON h.location_id = d.b AND h.forecast_date = m.scheduled_local_date AND h.hazard IS NOT NULL
  WHERE m.risk_status = 'no_forecast' QUALIFY row_number() OVER (PARTITION BY m.task_id ORDER BY round(d.km, 6), d.b) = 1)
SELECT task_id, location_id, scheduled_local_date, b AS donor_location_id, km AS distance_km,
  CAST(hazard * sensitivity // 100 AS INTEGER) AS weather_risk_score,
  CASE WHEN hazard IS NULL THEN 'unknown' WHEN hazard * sensitivity // 100 >= 60 THEN 'high'
       WHEN hazard * sensitivity // 100 >= 30 THEN 'medium' ELSE 'low' END AS weather_risk_label
FROM mart LEFT JOIN donors USING (task_id) WHERE risk_status = 'no_forecast'"""

_CHANGES_UNTIL = "TIMESTAMPTZ '2026-10-28 06:00:00+00'"
STREAM_TASK_CHANGES_TO_MART_SQL = _with(
    STAGING_CTES,
    FORECAST_CTES,
    _HISTORY,
    f"""
changed_tasks AS (
  SELECT t.* REPLACE (CASE WHEN c.task_id IS NULL THEN t.state ELSE c.state END AS state,
                      CASE WHEN c.task_id IS NULL THEN t.scheduled_at ELSE c.scheduled_at END AS scheduled_at)
  FROM stg_tasks t LEFT JOIN history c
    ON c.task_id = t.task_id AND c.changed_at <= {_CHANGES_UNTIL} AND (c.next_at IS NULL OR c.next_at > {_CHANGES_UNTIL}))""",
    _mart_ctes(_CHANGES_UNTIL, tasks="changed_tasks"),
) + "SELECT * FROM mart"

STREAM_STALE_FORECAST_ALERTS_SQL = _with(
    STAGING_CTES,
    FORECAST_CTES,
    """
landings AS (
  SELECT location_id, landed_at, max(max(fetched_at)) OVER w AS newest, newest + INTERVAL 30 HOUR AS stale_from,
         lag(landed_at) OVER w IS NULL AS is_first, lead(landed_at) OVER w AS next_at
  FROM cls WHERE reason IS NULL GROUP BY location_id, landed_at WINDOW w AS (PARTITION BY location_id ORDER BY landed_at))""",
) + """SELECT location_id, greatest(landed_at, stale_from) AS opened_at,
  (SELECT min(n.landed_at) FROM landings n
   WHERE n.location_id = l.location_id AND n.landed_at > l.landed_at AND n.stale_from >= n.landed_at) AS closed_at,
  newest AS last_fetched_at
FROM landings l
WHERE stale_from < coalesce(next_at, (SELECT max(landed_at) FROM resp)) AND (is_first OR stale_from >= landed_at)"""

_DAYS = range(18, 26)
PUBLISH_MART_VERSIONS_SQL = (
    _with(STAGING_CTES, FORECAST_CTES, *[_mart_ctes(f"TIMESTAMPTZ '2026-10-{day} 06:00:00+00'", f"_{day}") for day in _DAYS])
    + "SELECT CAST(row_number() OVER w AS INTEGER) AS version, *, CAST(nullif(row_number() OVER w - 1, 0) AS INTEGER) AS visible_version, "
    "coalesce(lag(tasks) OVER w, 0) AS visible_tasks FROM ("
    + " UNION ALL ".join(
        f"SELECT scored_as_of, count(*) AS tasks, {_LABEL_COUNTS} FROM mart_{day} GROUP BY scored_as_of"
        for day in _DAYS
    )
    + ") WINDOW w AS (ORDER BY scored_as_of)"
)

_OBJECTS = ("raw_tasks", "raw_locations", "stg_tasks", "stg_locations")
_REPORTS = {
    "risk_status_summary": RISK_STATUS_SUMMARY_SQL,
    "risk_by_location_day": RISK_BY_LOCATION_DAY_SQL,
    "risk_by_category": RISK_BY_CATEGORY_SQL,
    "budget_at_risk": BUDGET_AT_RISK_SQL,
    "country_daily_risk": COUNTRY_DAILY_RISK_SQL,
}
PUBLISH_WAREHOUSE_SQL = _MART + " UNION ALL ".join(
    [f"SELECT '{n}' AS object_name, '{'view' if n.startswith('stg') else 'table'}' AS kind, count(*) AS rows FROM {n}" for n in _OBJECTS]
    + ["SELECT 'raw_weather_forecast', 'table', count(*) FROM parsed", "SELECT 'task_risk_mart', 'table', count(*) FROM mart"]
    + [f"SELECT '{name}', 'table', count(*) FROM ({sql})" for name, sql in _REPORTS.items()]
)
