"""Calling the daily forecast service from executors.

``fetch_forecasts`` sends one request per request row with a per-call timeout and up to
``attempts`` tries (retrying timeouts, 429 and 5xx with exponential backoff) and returns
one response row per request, also when every try failed. The calls run inside
``mapInPandas`` on executors; the number of request partitions bounds how many calls
run at once. The result must be stored once (``land_responses``) and parsed from
storage: every action on an unstored result would call the service again.

The transport is any picklable object with ``get(url, params, timeout)`` returning
``(http_status | None, body | None, error | None)``; ``HttpTransport`` uses the
standard library.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyrisk.sources.tables import materialize
from skyrisk.sources.versions import table_exists

FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
# Daily variables requested, in the order they are stored.
DAILY_VARIABLES = ("precipitation_sum", "wind_speed_10m_max", "temperature_2m_max", "temperature_2m_min")

FETCH_SCHEMA = (
    "location_id string, fetched_at timestamp, http_status int, attempts int, body string, error string"
)


class HttpTransport:
    """GET with ``urllib``; a transport failure returns status None and the error text."""

    def get(self, url: str, params: dict, timeout: float):
        import urllib.error
        import urllib.parse
        import urllib.request

        full = f"{url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(full, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", "replace") if e.fp else None
            return e.code, body, f"HTTP {e.code}"
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"


def request_params(lat: float, lng: float, timezone: str, forecast_days: int) -> dict:
    return {
        "latitude": lat,
        "longitude": lng,
        "timezone": timezone,
        "forecast_days": forecast_days,
        "daily": ",".join(DAILY_VARIABLES),
    }


def ship_by_value(transport_module: str) -> None:
    """Pickle this module's and the transport's code by value for the executors.

    The calls run in executor Python workers, which then need neither this package nor
    the transport's module installed.
    """
    import pyspark.cloudpickle as cloudpickle

    for name in {__name__, transport_module}:
        module = sys.modules.get(name)
        if module is not None and name not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(module)


def _retryable(status) -> bool:
    return status is None or status == 429 or status >= 500


def answer(transport, lat: float, lng: float, timezone: str, forecast_days: int, url: str, attempts: int, timeout_s: float, backoff_s: float) -> dict:
    """The outcome of one request after up to ``attempts`` tries."""
    import time

    params = request_params(lat, lng, timezone, int(forecast_days))
    status = body = error = None
    tries = 0
    for tries in range(1, attempts + 1):
        status, body, error = transport.get(url, params, timeout_s)
        if not _retryable(status) or tries == attempts:
            break
        time.sleep(backoff_s * (2 ** (tries - 1)))
    return {"http_status": status, "attempts": tries, "body": body, "error": error if status != 200 else None}


def fetch_forecasts(
    requests: DataFrame,
    transport=None,
    attempts: int = 3,
    timeout_s: float = 10.0,
    backoff_s: float = 1.0,
    concurrency: int = 32,
    url: str = FORECAST_URL,
) -> DataFrame:
    """One response row per forecast request row (see ``forecast_requests``).

    Requests are spread over ``concurrency`` tasks, which also caps how many are open at once.
    Where ``requests`` has a column ``url``, its value is the service address for that request.
    """
    transport = transport or HttpTransport()
    ship_by_value(type(transport).__module__)

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                found = answer(
                    transport, row.lat, row.lng, row.timezone, row.forecast_days,
                    getattr(row, "url", None) or url, attempts, timeout_s, backoff_s,
                )
                out.append({"location_id": row.location_id, "fetched_at": row.fetched_at, **found})
            frame = pd.DataFrame(out, columns=["location_id", "fetched_at", "http_status", "attempts", "body", "error"])
            frame["http_status"] = frame["http_status"].astype("Int32")
            frame["attempts"] = frame["attempts"].astype("Int32")
            yield frame

    return requests.repartition(concurrency, "location_id").mapInPandas(call_all, FETCH_SCHEMA)


def land_responses(fetched: DataFrame, path: str) -> DataFrame:
    """Add fetched responses to those at ``path``, in the landing layout; return the new ones.

    Earlier fetches stay. response_id is a hash of location, request time and this
    fetch, so another fetch for the same instant has ids of its own; landed_at is when
    the fetch was stored.
    """
    spark, fetch, now = fetched.sparkSession, uuid.uuid4().hex, datetime.now(timezone.utc)
    landed = fetched.select(
        F.xxhash64("location_id", "fetched_at", F.lit(fetch)).alias("response_id"),
        "location_id",
        "fetched_at",
        "http_status",
        "attempts",
        "body",
        "error",
        F.lit(now).alias("landed_at"),
    )
    landed.write.mode("append").parquet(path)
    return spark.read.parquet(path).filter(F.col("landed_at") == F.lit(now))


ANSWERS = f"{FETCH_SCHEMA}, run int"


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """Final answers stored so far by ``fetch_in_groups``; none where nothing is stored yet."""
    return spark.read.schema(ANSWERS).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], ANSWERS)


def fetch_in_groups(requests: DataFrame, path: str, transport=None, groups: int = 16, **calling) -> Iterator[int]:
    """Fetch what the answers at ``path`` lack, group by group; yields each group's number once its answers are stored.

    A request whose final answer is stored, an error or timeout included, is never sent again,
    so a run that stopped anywhere is finished by another one. At most the group under way
    at the stop is repeated. ``run`` numbers the runs that stored something, from 1. Requests
    are told apart by ``location_id`` and ``fetched_at``; ``calling`` goes to ``fetch_forecasts``.
    """
    spark, key = requests.sparkSession, ["location_id", "fetched_at"]
    answered = read_answers(spark, path)
    run = 1 + (answered.agg(F.max("run")).first()[0] or 0)
    open_requests = materialize(requests.join(answered.select(*key), key, "left_anti").withColumn("_hash", F.xxhash64(*key).cast("double")))
    low, high = open_requests.agg(F.min("_hash"), F.max("_hash")).first()
    if low is None:
        return
    # Groups of equal hash ranges: about equally large, and the first and the last are never empty.
    group = F.least(F.coalesce(F.width_bucket("_hash", F.lit(low), F.lit(high), F.lit(groups)), F.lit(1)), F.lit(groups))
    for number in range(1, groups + 1):
        own = open_requests.filter(group == number).drop("_hash")
        fetch_forecasts(own, transport, **calling).withColumn("run", F.lit(run)).write.mode("append").parquet(path)
        yield number


def fetch_remaining(requests: DataFrame, path: str, transport=None, groups: int = 16, **calling) -> DataFrame:
    """Run ``fetch_in_groups`` to its end; return all stored answers."""
    for _ in fetch_in_groups(requests, path, transport, groups, **calling):
        pass
    return read_answers(requests.sparkSession, path)
