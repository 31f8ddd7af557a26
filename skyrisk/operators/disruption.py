"""Learning from past bookings how weather and kind of work lead to disruption."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrisk.functions.risk import DEFAULT_MODEL, RiskModel
from skyrisk.functions.time import MICROS_PER_DAY, instant, instant_lit
from skyrisk.operators.bookings import dated_bookings, holds_at, task_history, with_forecast_at
from skyrisk.operators.forecasts import with_hazard
from skyrisk.sources.tables import materialize

POINTS = ["rain_points", "wind_points", "heat_points", "cold_points", "hazard"]
#: What a prediction depends on. All are small whole numbers, so equal bookings are learned as one weighted row.
FACTS = [*POINTS, "sensitivity", "days_ahead"]


def pending_bookings(
    history: DataFrame, tasks: DataFrame, locations: DataFrame, forecasts: DataFrame, moments: list, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Every booking still to come at each of ``moments``, with ``FACTS`` as they were known then."""
    at_moment = dated_bookings(history, tasks, locations, model).withColumn("at", F.explode(F.array(*[instant_lit(m) for m in moments])))
    pending = at_moment.filter(holds_at(F.col("at")) & (F.col("scheduled_at") > F.col("at")))
    days = F.floor((F.unix_micros("scheduled_at") - F.unix_micros("at")) / F.lit(MICROS_PER_DAY))
    pending = pending.select("task_id", "scheduled_at", "next_state", "at", "location_id", "scheduled_local_date", "sensitivity")
    return with_hazard(with_forecast_at(pending, forecasts, "at"), model).withColumn("days_ahead", F.least(days, F.lit(14)))


def as_features(facts: DataFrame) -> DataFrame:
    """``features``: the weather weighed by how sensitive the work is, missing weather, and the days ahead."""
    exposed = F.col("sensitivity") / F.lit(100.0)
    numbers = {f"_{p}": F.coalesce(F.col(p) / F.lit(100.0), F.lit(0.0)) * exposed for p in POINTS}
    numbers |= {
        "_exposed": exposed,
        "_unknown": F.when(F.col("hazard").isNull(), exposed).otherwise(0.0),
        "_days": F.log1p(F.col("days_ahead").cast("double")),
        "_today": F.when(F.col("days_ahead") == 0, 1.0).otherwise(0.0),
    }
    return VectorAssembler(inputCols=list(numbers), outputCol="features").transform(facts.withColumns(numbers)).drop(*numbers)


def predict_disruption(
    changes: DataFrame,
    tasks: DataFrame,
    locations: DataFrame,
    forecasts: DataFrame,
    as_of,
    days: int = 14,
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Probability that each booking pending at ``as_of`` is cancelled or moved rather than completed.

    Learned by logistic regression from bookings as they stood at the same hour of each of
    the ``days`` before and that were decided by ``as_of``. Changes and forecasts after
    ``as_of`` are dropped first, so nothing later can influence it.
    """
    history = task_history(changes.filter(F.col("changed_at") <= instant_lit(as_of)))
    known = forecasts.filter(F.col("fetched_at") <= instant_lit(as_of))
    past = [instant(as_of) - timedelta(days=d) for d in range(1, days + 1)]
    # One pass finds the bookings of all moments; only what is learned from or predicted is kept.
    bookings = pending_bookings(history, tasks, locations, known, [*past, as_of], model)
    bookings = materialize(bookings.select("task_id", "scheduled_at", "next_state", (F.col("at") == instant_lit(as_of)).alias("now"), *FACTS))
    decided = bookings.filter(~F.col("now") & F.col("next_state").isin("completed", "cancelled", "assigned"))
    disrupted = (F.col("next_state") != "completed").cast("double").alias("label")
    learning = decided.groupBy(*FACTS, disrupted).agg(F.count("*").cast("double").alias("weight"))
    # One harmless booking of each outcome keeps the model defined where the history has none.
    prior = decided.sparkSession.sql("select 0 hazard, 0 sensitivity, 0 days_ahead, explode(array(0D, 1D)) label, 1D weight")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4).fit(as_features(learning.unionByName(prior, allowMissingColumns=True)))
    scored = fitted.transform(as_features(bookings.filter("now").select("task_id", "scheduled_at", *FACTS)))
    return scored.select("task_id", "scheduled_at", vector_to_array("probability")[1].alias("disruption_probability"))
