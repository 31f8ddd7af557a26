"""Task-level predicates and classifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrisk.functions.risk import DEFAULT_MODEL, RiskModel
from skyrisk.functions.time import instant_lit


def is_upcoming(as_of) -> Column:
    """State exactly 'assigned' and scheduled strictly after ``as_of``; NULL reads as false."""
    return F.coalesce((F.col("state") == F.lit("assigned")) & (F.col("scheduled_at") > instant_lit(as_of)), F.lit(False))


def upcoming_tasks(tasks: DataFrame, as_of) -> DataFrame:
    """Deduplicated tasks whose work is still to come at ``as_of``."""
    return tasks.filter(is_upcoming(as_of))


def with_exposure(tasks: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    return tasks.withColumns(
        {"exposure": model.exposure(F.col("category")), "sensitivity": model.sensitivity(F.col("category"))}
    )


def task_exposure(tasks: DataFrame, model: RiskModel = DEFAULT_MODEL) -> DataFrame:
    """task_id, category, exposure and sensitivity by exact category."""
    return with_exposure(tasks.select("task_id", "category"), model)
