"""The risk model: category exposure, hazard points per weather variable, labels.

All values are defaults of a frozen ``RiskModel``; callers pass their own model to
change categories, thresholds or label bands without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The thirteen task categories of the marketplace, in the order the source lists them.
CATEGORIES = (
    "Gardening",
    "Roof Cleaning",
    "Lawn Mowing",
    "Pool Cleaning",
    "Exterior Painting",
    "Tax Return",
    "Online Tutoring",
    "Graphic Design",
    "Bookkeeping",
    "Photography",
    "Event Setup",
    "Moving & Removals",
    "Cleaning",
)

# Documented budget range (inclusive, in currency units) of each category.
BUDGET_RANGES = {
    "Gardening": (80, 300),
    "Roof Cleaning": (200, 600),
    "Lawn Mowing": (60, 180),
    "Pool Cleaning": (80, 200),
    "Exterior Painting": (400, 1500),
    "Tax Return": (150, 500),
    "Online Tutoring": (30, 100),
    "Graphic Design": (100, 500),
    "Bookkeeping": (100, 400),
    "Photography": (200, 800),
    "Event Setup": (150, 600),
    "Moving & Removals": (200, 1000),
    "Cleaning": (100, 400),
}

TASK_STATES = ("open", "assigned", "completed", "cancelled")
COUNTRY_CODES = ("AU", "US", "GB")

STATUS_NOT_UPCOMING = "not_upcoming"
STATUS_NOT_SENSITIVE = "not_sensitive"
STATUS_UNKNOWN_LOCATION = "unknown_location"
STATUS_NO_FORECAST = "no_forecast"
STATUS_SCORED = "scored"


@dataclass(frozen=True)
class RiskModel:
    """Exposure classes, hazard thresholds and label bands.

    Thresholds are inclusive and ordered from mild to severe; a variable scores the
    points of the most severe threshold it reaches, else 0. Heat and rain count upward,
    cold counts downward (a minimum at or below the threshold).
    """

    outdoor: tuple[str, ...] = ("Gardening", "Roof Cleaning", "Lawn Mowing", "Pool Cleaning", "Exterior Painting")
    indoor: tuple[str, ...] = ("Tax Return", "Online Tutoring", "Graphic Design", "Bookkeeping")
    outdoor_sensitivity: int = 100
    mixed_sensitivity: int = 50
    indoor_sensitivity: int = 0
    points: tuple[int, int, int] = (30, 60, 100)
    rain_mm: tuple[float, float, float] = (1.0, 5.0, 15.0)
    wind_kmh: tuple[float, float, float] = (25.0, 40.0, 60.0)
    heat_c: tuple[float, float, float] = (32.0, 36.0, 40.0)
    cold_c: tuple[float, float, float] = (2.0, -3.0, -10.0)
    medium_from: int = 30
    high_from: int = 60

    # -- exposure -----------------------------------------------------------------
    def exposure(self, category: Column) -> Column:
        """'outdoor', 'indoor' or 'mixed' by exact category; anything else is mixed."""
        return (
            F.when(category.isin(list(self.outdoor)), F.lit("outdoor"))
            .when(category.isin(list(self.indoor)), F.lit("indoor"))
            .otherwise(F.lit("mixed"))
        )

    def sensitivity(self, category: Column) -> Column:
        return (
            F.when(category.isin(list(self.outdoor)), F.lit(self.outdoor_sensitivity))
            .when(category.isin(list(self.indoor)), F.lit(self.indoor_sensitivity))
            .otherwise(F.lit(self.mixed_sensitivity))
            .cast("int")
        )

    # -- hazard points --------------------------------------------------------------
    def _points(self, value: Column, thresholds: tuple[float, float, float], upward: bool) -> Column:
        mild, moderate, severe = thresholds
        p_mild, p_moderate, p_severe = self.points

        def reached(t: float) -> Column:
            return value >= F.lit(t) if upward else value <= F.lit(t)

        return (
            F.when(value.isNull() | F.isnan(value), F.lit(None))
            .when(reached(severe), F.lit(p_severe))
            .when(reached(moderate), F.lit(p_moderate))
            .when(reached(mild), F.lit(p_mild))
            .otherwise(F.lit(0))
            .cast("int")
        )

    def rain_points(self, precipitation_mm: Column) -> Column:
        return self._points(precipitation_mm, self.rain_mm, upward=True)

    def wind_points(self, wind_max_kmh: Column) -> Column:
        return self._points(wind_max_kmh, self.wind_kmh, upward=True)

    def heat_points(self, temp_max_c: Column) -> Column:
        return self._points(temp_max_c, self.heat_c, upward=True)

    def cold_points(self, temp_min_c: Column) -> Column:
        return self._points(temp_min_c, self.cold_c, upward=False)

    @staticmethod
    def hazard(*points: Column) -> Column:
        """Greatest of the variable points, NULL when any of them is NULL.

        ``greatest`` alone skips NULLs, which would let missing weather read as calm.
        """
        any_missing = points[0].isNull()
        for p in points[1:]:
            any_missing = any_missing | p.isNull()
        return F.when(~any_missing, F.greatest(*points)).cast("int")

    # -- labels -------------------------------------------------------------------------
    def label(self, score: Column) -> Column:
        return (
            F.when(score.isNull(), F.lit("unknown"))
            .when(score >= F.lit(self.high_from), F.lit("high"))
            .when(score >= F.lit(self.medium_from), F.lit("medium"))
            .otherwise(F.lit("low"))
        )


DEFAULT_MODEL = RiskModel()
