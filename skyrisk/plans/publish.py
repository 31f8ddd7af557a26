"""Jobs that write tables: raw loads, the forecast table, the mart and the quality report.

Writes replace (whole tables, or only the partitions a run covers), so every job can be
rerun with the same inputs and leaves the same tables behind.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrisk.functions.risk import DEFAULT_MODEL, RiskModel
from skyrisk.functions.time import DEFAULT_AS_OF, instant, instant_lit, utc_date
from skyrisk.functions.zones import iana_zone_names
from skyrisk.operators import activity, bookings, forecasts, quality, reports
from skyrisk.operators.dedup import TASK_VERSION_ORDER
from skyrisk.operators.reports import preview
from skyrisk.operators.tasks import upcoming_tasks
from skyrisk.plans.inputs import Inputs
from skyrisk.plans.jobs import build_mart, quality_checks
from skyrisk.schemas import FORECAST_COLUMNS, FORECAST_RESPONSES, LOCATION_COLUMNS, TASK_COLUMNS
from skyrisk.sources import tables
from skyrisk.sources.forecast_service import fetch_forecasts, land_responses
from skyrisk.sources.tables import materialize, output_path, replace_table, write_partitions
from skyrisk.sources.versions import read_version, store_version, versions

FORECAST_TABLE = "forecast_daily"
REJECTED_TABLE = "forecast_rejected"
MART_TABLE = "task_risk_mart"
QUALITY_TABLE = "quality_report"


# -- raw loads -------------------------------------------------------------------------------


def load_raw_tasks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the folder's task file into the raw tasks table and report its counts."""
    loaded = tables.load_raw_tasks(spark, [tables.table_path(root, "raw_tasks")], target or output_path(spark, "raw_tasks"))
    return loaded.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("task_id").alias("distinct_task_ids"),
        F.count_if(F.col("task_id").isNull()).alias("null_task_ids"),
    )


def source_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the three raw tables that are missing, extra or of another type."""
    i = Inputs(spark, root)
    return tables.source_schema_check(
        spark, {"raw_tasks": i.raw_tasks, "raw_locations": i.raw_locations, "forecast_responses": i.responses}
    )


# -- staging views -------------------------------------------------------------------------------


def _parquet_ref(path: str) -> str:
    return "parquet.`" + path.replace("`", "``") + "`"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def staging_view_sql(raw_tasks: str, raw_locations: str) -> dict[str, str]:
    """SQL text of the two staging views over the named relations, by the operators' own rules."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in TASK_VERSION_ORDER)
    cols = ", ".join(TASK_COLUMNS)
    zones = ", ".join(_sql_string(z) for z in iana_zone_names())
    loc_cols = ", ".join(c for c in LOCATION_COLUMNS if c != "timezone")
    return {
        "stg_tasks": (
            f"SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY task_id ORDER BY {order}) AS _version_rank "
            f"FROM {raw_tasks} WHERE task_id IS NOT NULL) WHERE _version_rank = 1"
        ),
        "stg_locations": (
            f"SELECT {loc_cols}, CASE WHEN timezone IN ({zones}) THEN timezone END AS timezone "
            f"FROM {raw_locations}"
        ),
    }


def publish_staging_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish stg_tasks and stg_locations as SQL views over the raw tables.

    The views keep their SQL text, so each query re-reads the raw files. Publishing
    again replaces them. Returns each view's current row count.
    """
    sql = staging_view_sql(*[_parquet_ref(tables.table_path(root, name)) for name in ("raw_tasks", "raw_locations")])
    for name, body in sql.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {body}")
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        for name in sql
    ]
    return counts[0].unionByName(counts[1])


# -- forecasts ---------------------------------------------------------------------------------------


LOAD_SUMMARY = T.StructType(
    [
        T.StructField("fetch_date", T.DateType()),
        T.StructField("responses", T.LongType()),
        T.StructField("good", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("forecast_rows", T.LongType()),
    ]
)


def store_forecasts(classified: DataFrame, forecast_path: str, rejected_path: str) -> DataFrame:
    """Write parsed rows and rejects, both partitioned by fetch date; return per-day counts.

    Only the fetch dates present in ``classified`` are replaced. It is read several times:
    pass it checkpointed, so that the writes and the summary never parse a body again.
    """
    staged = classified.withColumn("fetch_date", utc_date("fetched_at"))
    parsed = forecasts.parse_forecasts(staged.drop("fetch_date"))
    days = staged.select("fetch_date").distinct()
    write_partitions(parsed, forecast_path, "fetch_date", covered=days)
    rejected = forecasts.rejected_responses(staged.drop("fetch_date")).withColumn("fetch_date", utc_date("fetched_at"))
    write_partitions(rejected, rejected_path, "fetch_date", covered=days)
    per_day = staged.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("reason").isNull()).alias("good"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.coalesce(F.sum("n_days"), F.lit(0)).cast("bigint").alias("forecast_rows"),
    )
    return per_day


def load_forecasts(
    spark: SparkSession,
    root: str,
    forecast_path: str | None = None,
    rejected_path: str | None = None,
    classified: DataFrame | None = None,
) -> DataFrame:
    """Parse all landed responses into the forecast table and quarantine the rejects.

    ``classified`` passes on responses of ``root`` that are already classified and stored.
    """
    summary = store_forecasts(
        materialize(Inputs(spark, root).classified) if classified is None else classified,
        forecast_path or output_path(spark, FORECAST_TABLE),
        rejected_path or output_path(spark, REJECTED_TABLE),
    )
    return materialize(summary)


def read_forecast_table(spark: SparkSession, path: str) -> DataFrame:
    return read_version(spark, path).select(*FORECAST_COLUMNS)


def reload_fetch_day(
    spark: SparkSession,
    root: str,
    fetch_day: str = "2026-10-24",
    forecast_path: str | None = None,
) -> DataFrame:
    """Rebuild one fetch-date partition from every stored response fetched that UTC day.

    The forecast table must exist. Responses are selected by a range on fetched_at, which
    reaches the Parquet scan; other partitions are not touched. Returns the new partition.
    """
    path = forecast_path or output_path(spark, FORECAST_TABLE)
    start = instant(f"{fetch_day} 00:00:00")
    end = start + timedelta(days=1)
    i = Inputs(spark, root)
    day = i.responses.filter((F.col("fetched_at") >= instant_lit(start)) & (F.col("fetched_at") < instant_lit(end)))
    day_inputs = Inputs(spark, raw_locations=i.raw_locations, responses=day)
    parsed = materialize(day_inputs.forecasts)
    day_only = spark.range(1).select(F.lit(fetch_day).cast("date").alias("fetch_date"))
    write_partitions(parsed, path, "fetch_date", covered=day_only)
    return read_forecast_table(spark, path).filter(F.col("fetch_date") == F.lit(fetch_day).cast("date"))


# -- mart and report --------------------------------------------------------------------------------


def write_mart(mart: DataFrame, target: str) -> DataFrame:
    return replace_table(mart, target, view_name=MART_TABLE)


def task_risk_mart(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    target: str | None = None,
    forecast_path: str | None = None,
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Build the mart for ``as_of`` and write it, replacing the old one; returns the table.

    Forecasts come from the stored forecast table when ``forecast_path`` is given (its
    fetch_date partitions after as_of are pruned), else from parsing the landed responses.
    """
    stored = read_forecast_table(spark, forecast_path) if forecast_path else None
    mart = build_mart(Inputs(spark, root, forecasts=stored), as_of, model)
    return write_mart(mart, target or output_path(spark, MART_TABLE))


def task_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every task's periods of equal state and schedule, replacing the table; returns it."""
    periods = bookings.task_periods(tables.read_table(spark, root, "task_state_changes"), Inputs(spark, root).tasks)
    return replace_table(periods, target or output_path(spark, "task_history"), view_name="task_history")


def active_tasks_rolling(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Tasks changed per day, week and four weeks, counted from daily summaries that this job builds anew.

    ``activity.add_daily_activity`` adds later changes to the stored summaries.
    """
    daily = activity.build_daily_activity(tables.read_table(spark, root, "task_state_changes"), target or output_path(spark, "daily_activity"))
    return activity.rolling_activity(daily)


def mart_version_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per complete version of the mart at ``path``: its instant, tasks and label counts."""

    def counted(number: int) -> DataFrame:
        labels = [F.count_if(F.col("weather_risk_label") == label).alias(label) for label in ("high", "medium", "low", "unknown")]
        rows = read_version(spark, path, number)
        return rows.agg(F.max("scored_as_of").alias("scored_as_of"), F.count("*").alias("tasks"), *labels).select(F.lit(number).alias("version"), "*")

    return reduce(DataFrame.unionByName, map(counted, versions(spark, path)))


def preview_mart(spark: SparkSession, root: str, n: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The first n rows of the published mart in task-id order."""
    return preview(task_risk_mart(spark, root, as_of), n)


def run_quality_checks(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check: failures (its row count) and passed; one job for all checks."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")
        for name, df in checks.items()
    ]
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report.withColumn("passed", F.col("failures") == 0)


def quality_report(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None, classified: DataFrame | None = None
) -> DataFrame:
    """Run the ten checks and write the report table, replacing it (``classified`` as in ``load_forecasts``)."""
    report = run_quality_checks(quality_checks(Inputs(spark, root, classified=classified), as_of))
    return replace_table(report, target or output_path(spark, QUALITY_TABLE), view_name=QUALITY_TABLE)


def daily_risk_run(
    spark: SparkSession,
    root: str,
    as_of=DEFAULT_AS_OF,
    forecast_path: str | None = None,
    rejected_path: str | None = None,
    mart_path: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Load forecasts, rebuild the mart from the forecast table, then the quality report.

    Steps run in order; an exception in one stops the later ones and leaves the tables
    already written. Bodies are parsed once, for all steps. Returns one row per step with
    the rows it returned.
    """
    forecast_path = forecast_path or output_path(spark, FORECAST_TABLE)
    classified = materialize(Inputs(spark, root).classified)
    summary = load_forecasts(spark, root, forecast_path, rejected_path, classified)
    mart = task_risk_mart(spark, root, as_of, mart_path, forecast_path=forecast_path)
    report = quality_report(spark, root, as_of, report_path, classified)
    steps = [("load_forecasts", summary.count()), ("task_risk_mart", mart.count()), ("quality_report", report.count())]
    return spark.createDataFrame(steps, "step string, rows bigint")


# -- the whole warehouse --------------------------------------------------------------------------


REPORTS = {
    "risk_status_summary": reports.risk_status_summary,
    "risk_by_location_day": reports.risk_by_location_day,
    "risk_by_category": reports.risk_by_category,
    "budget_at_risk": reports.budget_at_risk,
    "country_daily_risk": reports.country_daily_risk,
}


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as the catalog table ``schema.table``, replacing it; return the table.

    The rows are stored in a new folder, to which the table's name then moves in one
    step. Only where the columns have changed is the name dropped and made anew.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.split('.')[0]}")
    folder = store_version(df, output_path(spark, f"tables/{name}"))
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(folder).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_string(folder)}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=folder, source="parquet")
    return spark.table(name)


def publish_warehouse(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """Publish every layer under a catalog name: raw tables, staging views, the mart and its reports.

    Schema ``raw`` holds the tables as received and the parsed forecasts, ``staging`` the
    views over them, ``marts`` the risk mart and the reports. Each layer reads the one
    before from its stored tables, so response bodies are parsed once. Returns one row
    per object: its name, kind and row count.
    """
    landed = Inputs(spark, root)
    stored = Inputs(
        spark,
        raw_tasks=save_table(landed.raw_tasks, "raw.raw_tasks"),
        raw_locations=save_table(landed.raw_locations, "raw.raw_locations"),
        forecasts=save_table(landed.forecasts.hint("rebalance", "fetch_date").sortWithinPartitions("fetch_date"), "raw.raw_weather_forecast"),
    )
    published = {"raw.raw_tasks": "table", "raw.raw_locations": "table", "raw.raw_weather_forecast": "table"}
    spark.sql("CREATE SCHEMA IF NOT EXISTS staging")
    for name, body in staging_view_sql("raw.raw_tasks", "raw.raw_locations").items():
        spark.sql(f"CREATE OR REPLACE VIEW staging.{name} AS {body}")
        published[f"staging.{name}"] = "view"
    mart = save_table(build_mart(stored, as_of, model), f"marts.{MART_TABLE}")
    published[f"marts.{MART_TABLE}"] = "table"
    for name, report in REPORTS.items():
        save_table(report(mart), f"marts.{name}")
        published[f"marts.{name}"] = "table"
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name.split(".")[1]).alias("object_name"), F.lit(kind).alias("kind"), "rows")
        for name, kind in published.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def fetch_and_land(
    spark: SparkSession, root: str, transport, target: str, as_of=DEFAULT_AS_OF, backoff_s: float = 1.0, addresses: DataFrame | None = None
) -> DataFrame:
    """Request a forecast for every location with upcoming work and store the responses once.

    ``addresses`` (``location_id``, ``url``) names places with a service address of their own.
    """
    i = Inputs(spark, root)
    requests = forecasts.forecast_requests(i.locations, upcoming_tasks(i.tasks, as_of), as_of)
    if addresses is not None:
        requests = requests.join(addresses, "location_id", "left")
    return land_responses(fetch_forecasts(requests, transport, backoff_s=backoff_s), target)


def fetch_and_load_forecasts(
    spark: SparkSession,
    root: str,
    transport,
    landing: str,
    as_of=DEFAULT_AS_OF,
    forecast_path: str | None = None,
    rejected_path: str | None = None,
    backoff_s: float = 1.0,
    addresses: DataFrame | None = None,
) -> DataFrame:
    """One fetch run: request forecasts, add the responses to ``landing`` and load all that landed.

    A location whose attempts all fail lands as a rejected response and stops nothing.
    Returns the load's counts per fetch date.
    """
    fetch_and_land(spark, root, transport, landing, as_of, backoff_s, addresses)
    landed = Inputs(spark, raw_locations=Inputs(spark, root).raw_locations, responses=spark.read.schema(FORECAST_RESPONSES).parquet(landing))
    return store_forecasts(
        materialize(landed.classified),
        forecast_path or output_path(spark, FORECAST_TABLE),
        rejected_path or output_path(spark, REJECTED_TABLE),
    )
