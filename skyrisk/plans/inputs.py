"""Lazy access to the raw tables of one folder and to their staged forms."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrisk.functions.time import instant_lit, utc_date
from skyrisk.operators.dedup import stg_tasks
from skyrisk.operators.forecasts import classify_responses, latest_forecasts, parse_forecasts
from skyrisk.operators.places import stg_locations
from skyrisk.sources.tables import read_table


class Inputs:
    """The three raw tables of a folder and the DataFrames every job derives from them.

    Each property is a lazy DataFrame; nothing is read until an action runs. Pass
    DataFrames explicitly to score other data (for example a stream's micro-batch).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        raw_tasks: DataFrame | None = None,
        raw_locations: DataFrame | None = None,
        responses: DataFrame | None = None,
        forecasts: DataFrame | None = None,
        classified: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = root
        self._raw_tasks = raw_tasks
        self._raw_locations = raw_locations
        self._responses = responses
        self._forecasts = forecasts
        self._classified = classified

    def _read(self, name: str) -> DataFrame:
        if self.root is None:
            raise ValueError(f"no folder given and no {name} DataFrame passed")
        return read_table(self.spark, self.root, name)

    @cached_property
    def raw_tasks(self) -> DataFrame:
        return self._raw_tasks if self._raw_tasks is not None else self._read("raw_tasks")

    @cached_property
    def raw_locations(self) -> DataFrame:
        return self._raw_locations if self._raw_locations is not None else self._read("raw_locations")

    @cached_property
    def responses(self) -> DataFrame:
        return self._responses if self._responses is not None else self._read("forecast_responses")

    @cached_property
    def tasks(self) -> DataFrame:
        return stg_tasks(self.raw_tasks)

    @cached_property
    def locations(self) -> DataFrame:
        return stg_locations(self.raw_locations)

    @cached_property
    def classified(self) -> DataFrame:
        return self._classified if self._classified is not None else classify_responses(self.responses, self.locations)

    @cached_property
    def forecasts(self) -> DataFrame:
        return self._forecasts if self._forecasts is not None else parse_forecasts(self.classified)

    def latest(self, as_of) -> DataFrame:
        """Latest forecasts at ``as_of``.

        On a stored table the fetch_date bound prunes partitions. Landed responses are
        bounded before anything else, so later bodies are neither shuffled nor parsed.
        """
        if self._forecasts is None:
            known = self.responses.filter(F.col("fetched_at") <= instant_lit(as_of))
            return latest_forecasts(parse_forecasts(classify_responses(known, self.locations)), as_of)
        bounded = self.forecasts.filter(F.col("fetch_date") <= utc_date(instant_lit(as_of)))
        return latest_forecasts(bounded, as_of)
