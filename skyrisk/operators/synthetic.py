"""Load-test task tables of any size, generated on executors with no driver-side rows.

Every random number is the first eight hex digits of ``md5("seed:key:field")`` over
2**32, so a row's values depend only on its number, never on partitioning or on
which executor computes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrisk.functions.risk import BUDGET_RANGES, CATEGORIES
from skyrisk.functions.time import instant, instant_lit
from skyrisk.schemas import TASK_COLUMNS

# Rows per 100 of each category, in category order; each category is one contiguous block.
CATEGORY_QUOTAS = (12, 8, 8, 6, 5, 10, 8, 7, 5, 9, 8, 7, 7)
OUTDOOR_CATEGORIES = ("Gardening", "Roof Cleaning", "Lawn Mowing", "Pool Cleaning", "Exterior Painting")
# Location pool slots per country: each AU location 9 times, US 3, GB 2.
POOL_SLOTS = {"AU": 9, "US": 3, "GB": 2}
# State mix: cumulative upper bounds of open, assigned, completed, cancelled.
STATE_MIX = (("open", 0.5), ("assigned", 0.7), ("completed", 0.9), ("cancelled", 1.0))
WORK_HOURS = (8, 9, 10, 11, 13, 14, 15)
TITLE_PATTERNS = ("{} job", "{} needed this week", "Looking for help: {}")


def draw(seed: int, key: Column, field: str) -> Column:
    """Uniform [0, 1) from md5 of ``seed:key:field``."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit(field)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def draw_int(seed: int, key: Column, field: str, low: int, high: int) -> Column:
    """Uniform integer in [low, high]."""
    return (F.lit(low) + F.floor(draw(seed, key, field) * F.lit(high - low + 1))).cast("int")


def _category(k: Column) -> Column:
    pos = F.pmod(k, F.lit(100))
    expr = None
    bound = 0
    for name, quota in zip(CATEGORIES, CATEGORY_QUOTAS):
        bound += quota
        expr = (F.when(pos < bound, F.lit(name)) if expr is None else expr.when(pos < bound, F.lit(name)))
    return expr


def _day_start(as_of) -> Column:
    midnight = instant(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    return instant_lit(midnight)


def _at(day_start: Column, days: Column, hours: Column, minutes: Column | None = None) -> Column:
    micros = F.unix_micros(day_start) + days.cast("bigint") * F.lit(86_400_000_000) + hours.cast("bigint") * F.lit(3_600_000_000)
    if minutes is not None:
        micros = micros + minutes.cast("bigint") * F.lit(60_000_000)
    return F.timestamp_micros(micros)


def _work_hour(seed: int, k: Column, field: str) -> Column:
    return F.element_at(F.array(*[F.lit(h) for h in WORK_HOURS]), draw_int(seed, k, field, 1, len(WORK_HOURS)))


def location_pool(locations: DataFrame, seed: int = 42) -> DataFrame:
    """Pool slots (slot, location_id, country) numbered 0..P-1 in a seeded shuffled order.

    Slots are sorted by a hash (a range-partitioned sort, balanced at any size); each
    partition's offset comes from its row count, so numbering needs no single-task window.
    """
    slots = F.coalesce(
        F.create_map(*[x for c, n in POOL_SLOTS.items() for x in (F.lit(c), F.lit(n))])[F.col("country")], F.lit(0)
    )
    expanded = (
        locations.filter(F.col("location_id").isNotNull())
        .withColumn("_slots", slots)
        .filter(F.col("_slots") > 0)
        .select("location_id", "country", F.explode(F.sequence(F.lit(1), F.col("_slots"))).alias("copy"))
        .withColumn("_key", F.xxhash64(F.lit(seed), F.col("location_id"), F.col("copy")))
    )
    ordered = expanded.orderBy("_key", "location_id", "copy").withColumn("_id", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_id"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted pool, so this running sum is tiny.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.withColumn("_offset", F.sum("_n").over(running) - F.col("_n")).select("_part", "_offset")
    numbered = ordered.join(offsets, part == F.col("_part"))
    local = F.col("_id") - F.shiftleft(F.col("_part"), 33)
    return numbered.select((F.col("_offset") + local).alias("slot"), "location_id", "country")


def generate_tasks(spark: SparkSession, n: int, locations: DataFrame, as_of, seed: int = 42) -> DataFrame:
    """``n`` clean raw task rows (T001, T002, ...) following the marketplace's rules.

    Categories follow exact quotas per 100 rows; locations go round-robin over the
    shuffled pool; state, budget and lifecycle timestamps are seeded draws.
    """
    pool = location_pool(locations, seed)
    pool_size = pool.count()
    if pool_size == 0:
        raise ValueError("the location pool is empty: no AU, US or GB locations")
    k = F.col("id")
    today = _day_start(as_of)
    now = instant_lit(as_of)
    base = spark.range(0, n).select(
        F.col("id"),
        F.format_string("T%03d", k + 1).alias("task_id"),
        _category(k).alias("category"),
        F.pmod(k, F.lit(pool_size)).alias("_slot"),
        draw(seed, k, "state").alias("_u_state"),
    )
    tasks = base.join(pool.withColumnRenamed("slot", "_slot"), "_slot", "left")
    state = None
    for name, upper in STATE_MIX:
        state = F.when(F.col("_u_state") < upper, F.lit(name)) if state is None else state.when(F.col("_u_state") < upper, F.lit(name))
    outdoor_au = F.col("category").isin(list(OUTDOOR_CATEGORIES)) & (F.col("country") == "AU")
    late_post = outdoor_au & (draw(seed, k, "late_post") < 0.25)
    posted = F.when(
        late_post, _at(today, -draw_int(seed, k, "posted_days", 1, 28), F.lit(23), F.lit(45))
    ).otherwise(
        _at(today, -draw_int(seed, k, "posted_days", 1, 28), draw_int(seed, k, "posted_hour", 7, 17), draw_int(seed, k, "posted_quarter", 0, 3) * 15)
    )
    tasks = tasks.withColumns({"state": state, "posted_at": posted})
    budget_lo = F.create_map(*[x for c, (lo, _) in BUDGET_RANGES.items() for x in (F.lit(c), F.lit(lo))])[F.col("category")]
    budget_hi = F.create_map(*[x for c, (_, hi) in BUDGET_RANGES.items() for x in (F.lit(c), F.lit(hi))])[F.col("category")]
    cents = budget_lo * 100 + F.floor(draw(seed, k, "budget") * ((budget_hi - budget_lo) * 100 + 1))
    title_pick = draw_int(seed, k, "title", 1, len(TITLE_PATTERNS))
    title = F.element_at(F.array(*[F.format_string(p.replace("{}", "%s"), F.col("category")) for p in TITLE_PATTERNS]), title_pick)
    s = F.col("state")
    cancelled_scheduled = (s == "cancelled") & (draw(seed, k, "cancel_schedule") < 0.5)
    has_times = s.isin("assigned", "completed") | cancelled_scheduled
    assigned_at = F.when(
        has_times, F.timestamp_micros(F.unix_micros("posted_at") + draw_int(seed, k, "assign_hours", 2, 48).cast("bigint") * 3_600_000_000)
    )
    tasks = tasks.withColumns({"budget": (cents / 100.0).cast("double"), "title": title, "assigned_at": assigned_at})
    completed_raw = F.timestamp_micros(F.unix_micros("assigned_at") + draw_int(seed, k, "done_days", 1, 7).cast("bigint") * 86_400_000_000)
    completed_day_start = F.timestamp_micros(F.unix_micros(completed_raw) - F.pmod(F.unix_micros(completed_raw), F.lit(86_400_000_000)))
    completed = F.when(
        completed_raw > now, _at(today, -draw_int(seed, k, "done_back", 1, 3), _work_hour(seed, k, "done_hour"))
    ).otherwise(_at(completed_day_start, F.lit(0), _work_hour(seed, k, "done_hour")))
    scheduled = (
        F.when(s == "assigned", _at(today, draw_int(seed, k, "sched_days", 1, 14), _work_hour(seed, k, "sched_hour")))
        .when(s == "completed", completed)
        .when(cancelled_scheduled, _at(today, draw_int(seed, k, "sched_days", 1, 7), _work_hour(seed, k, "sched_hour")))
    )
    return tasks.withColumn("scheduled_at", scheduled).select(*TASK_COLUMNS)


def _task_number(task_id: Column) -> Column:
    return F.regexp_extract(task_id, r"^T(\d+)$", 1).try_cast("bigint")


def inject_duplicate_versions(tasks: DataFrame, every: int = 37, shift_minutes: int = 90) -> DataFrame:
    """Every row, plus a stale open copy posted earlier for each task number divisible by ``every``.

    Deduplicating the output gives back the input.
    """
    chosen = tasks.filter((F.pmod(_task_number(F.col("task_id")), F.lit(every)) == 0) & F.col("posted_at").isNotNull())
    stale = chosen.withColumns(
        {
            "posted_at": F.timestamp_micros(F.unix_micros("posted_at") - F.lit(shift_minutes * 60_000_000)),
            "state": F.lit("open"),
            "assigned_at": F.lit(None).cast("timestamp"),
            "scheduled_at": F.lit(None).cast("timestamp"),
        }
    )
    return tasks.select(*TASK_COLUMNS).unionByName(stale.select(*TASK_COLUMNS))


def inject_orphan_locations(tasks: DataFrame, every: int = 53, missing_id: str = "LOC_MISSING") -> DataFrame:
    """Every row; task numbers divisible by ``every`` point at a location that does not exist."""
    chosen = F.coalesce(F.pmod(_task_number(F.col("task_id")), F.lit(every)) == 0, F.lit(False))
    return tasks.select(*TASK_COLUMNS).withColumn(
        "location_id", F.when(chosen, F.lit(missing_id)).otherwise(F.col("location_id"))
    )


def generate_load_test_tasks(
    spark: SparkSession,
    n: int,
    locations: DataFrame,
    as_of,
    seed: int = 42,
    duplicate_every: int = 37,
    orphan_every: int = 53,
) -> DataFrame:
    """Raw task rows for load tests: ``n`` generated tasks with planted orphans and stale copies."""
    clean = generate_tasks(spark, n, locations, as_of, seed)
    return inject_duplicate_versions(inject_orphan_locations(clean, orphan_every), duplicate_every)

