"""The forecast service as a Spark data source.

    spark.dataSource.register(forecast_source())
    spark.read.format("daily_forecasts").load(requests_path)

``requests_path`` is a Parquet folder of forecast requests (see ``forecast_requests``) in
storage that executors reach. Every row group of it is one partition, so the way requests
are stored sets how they are spread. Each read calls the service again; store the
result once (``land_responses``).
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timezone

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from skyrisk.sources.forecast_service import FETCH_SCHEMA, FORECAST_URL, HttpTransport, answer, ship_by_value

REQUEST_COLUMNS = ["location_id", "lat", "lng", "timezone", "forecast_days", "fetched_at"]


def open_storage(path: str):
    """Arrow's file system for a path or address, and the path within it."""
    from pyarrow import fs

    address = path.replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(address) if ":" in address.split("/")[0] else (fs.LocalFileSystem(), address)


class RequestGroup(InputPartition):
    """One row group of stored requests."""

    def __init__(self, file: str, group: int):
        super().__init__((file, group))
        self.file, self.group = file, group


class ForecastReader(DataSourceReader):
    """Asks the service for each stored request; failures are rows as well."""

    def __init__(self, transport, options: dict[str, str]):
        self.transport, self.path = transport, options["path"]
        self.calling = {
            "url": options.get("url", FORECAST_URL),
            "attempts": int(options.get("attempts", 3)),
            "timeout_s": float(options.get("timeout_s", 10)),
            "backoff_s": float(options.get("backoff_s", 1)),
        }

    def partitions(self) -> list[InputPartition]:
        from pyarrow import dataset

        storage, path = open_storage(self.path)
        stored = dataset.dataset(path, filesystem=storage, format="parquet")
        return [RequestGroup(part.path, group.id) for part in stored.get_fragments() for group in part.row_groups]

    def read(self, partition: RequestGroup | None) -> Iterator[tuple]:
        from pyarrow import parquet

        # A folder without requests has no partitions; Spark then reads once without one.
        if partition is None:
            return
        storage, _ = open_storage(self.path)
        with storage.open_input_file(partition.file) as opened:
            requests = parquet.ParquetFile(opened, coerce_int96_timestamp_unit="us").read_row_group(partition.group, REQUEST_COLUMNS)
        for row in requests.to_pylist():
            at = row["fetched_at"]
            at = at.replace(tzinfo=timezone.utc) if at is not None and at.tzinfo is None else at
            found = answer(self.transport, row["lat"], row["lng"], row["timezone"], row["forecast_days"], **self.calling)
            yield row["location_id"], at, found["http_status"], found["attempts"], found["body"], found["error"]


def forecast_source(transport=None, name: str = "daily_forecasts") -> type[DataSource]:
    """A data source class, to be registered with the session, that asks through ``transport``.

    Options: ``url``, ``attempts``, ``timeout_s`` and ``backoff_s``, as for ``fetch_forecasts``.
    """
    transport = transport or HttpTransport()
    ship_by_value(type(transport).__module__)
    ship_by_value(__name__)
    source_name = name

    class ForecastSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return FETCH_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return ForecastReader(transport, self.options)

    return ForecastSource
