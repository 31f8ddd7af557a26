"""Parquet tables whose readers always see one complete version.

A table is a folder. ``data`` holds write-once folders of Parquet files; ``versions`` holds
one small file per version, which names the schema and the data folders the version is
made of. A write stores all its rows first and then adds the file of the next version.
That one file is there or not, so a run that dies at any point leaves the version before
in force, and the rows it had stored belong to no version. Versions never change, and
earlier ones stay readable by number.

A table takes one writer at a time. Nothing is deleted: storage rules may expire data
folders that only old versions name.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: ``parts`` maps each partition folder (``day=2026-10-24``, or ``all``) to the write that holds it.
VERSION_FILE = "schema string, parts map<string,string>, version bigint"
WHOLE = "all"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``; any other trouble with reading it is raised."""
    try:
        spark.read.schema("x int").parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the table's complete versions, ascending; empty without a table."""
    folder = f"{path}/versions"
    if not table_exists(spark, folder):
        return []
    files = spark.read.schema(VERSION_FILE).json(folder).inputFiles()
    return sorted({int(f.rsplit("version=", 1)[1].split("/")[0]) for f in files})


def _version_file(spark: SparkSession, path: str, version: int | None) -> tuple[int, T.StructType | None, dict[str, str]]:
    known = versions(spark, path)
    if version is None:
        version = known[-1] if known else 0
    if version not in known:
        return version, None, {}
    found = spark.read.schema(VERSION_FILE).json(f"{path}/versions/version={version}").first()
    return version, T.StructType.fromJson(json.loads(found["schema"])), found["parts"] or {}


def _read(spark: SparkSession, path: str, schema: T.StructType, parts: dict[str, str]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/data/write={write}" + ("" if part == WHOLE else f"/{part}") for part, write in sorted(parts.items())]
    return spark.read.schema(schema).option("basePath", f"{path}/data").parquet(*folders).select(*[f"`{c}`" for c in schema.names])


def read_version(spark: SparkSession, path: str, version: int | None = None, only: dict[str, list] | None = None) -> DataFrame:
    """The table as its newest version has it, or as ``version`` had it.

    ``only`` names values of the partition column, for example ``{"bucket": [1, 5]}``:
    other partitions are not even listed.
    """
    path = path.rstrip("/")
    version, schema, parts = _version_file(spark, path, version)
    if schema is None:
        raise FileNotFoundError(f"{path} has no version {version}" if version else f"no table at {path}")
    if only is not None:
        wanted = {_part(column, v) for column, values in only.items() for v in values}
        parts = {p: w for p, w in parts.items() if p in wanted}
    return _read(spark, path, schema, parts)


def store_rows(df: DataFrame, path: str, by: str | None = None) -> str:
    """Store rows as a new data folder that no version names yet; return the folder's id."""
    write = uuid.uuid4().hex
    writer = df.write.partitionBy(by) if by else df.write
    writer.option("compression", "zstd").parquet(f"{path.rstrip('/')}/data/write=w{write}")
    return f"w{write}"


def publish(spark: SparkSession, path: str, schema: T.StructType, parts: dict[str, str]) -> int:
    """Add the next version's file: from here on, readers see ``parts``."""
    path = path.rstrip("/")
    number = (versions(spark, path) or [0])[-1] + 1
    row = spark.createDataFrame([(json.dumps(schema.jsonValue()), parts)], "schema string, parts map<string,string>")
    # Appending also passes over what a run that died here may have left.
    row.coalesce(1).write.mode("append").json(f"{path}/versions/version={number}")
    return number


def _part(column: str, value) -> str:
    return f"{column}={NULL_PARTITION if value is None else value}"


def _stored_parts(spark: SparkSession, path: str, write: str, by: str) -> dict[str, str]:
    """Partition folders that a write has rows in, from its file names."""
    if not table_exists(spark, f"{path}/data/write={write}"):
        return {}
    files = spark.read.schema("_x int").parquet(f"{path}/data/write={write}").inputFiles()
    return {unquote(f).rsplit("/", 2)[1]: write for f in files if f"/{by}=" in unquote(f)}


def store_version(df: DataFrame, path: str) -> str:
    """Make ``df`` the table's next version; returns the folder that holds exactly its rows."""
    path = path.rstrip("/")
    write = store_rows(df, path)
    publish(df.sparkSession, path, df.schema, {WHOLE: write})
    return f"{path}/data/write={write}"


def replace_all(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Make ``df`` the table's next version; returns it as stored.

    ``by`` partitions the table by one column of whole numbers or dates. ``df`` may read
    the table it replaces.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    write = store_rows(df, path, by)
    parts = _stored_parts(spark, path, write, by) if by else {WHOLE: write}
    publish(spark, path, df.schema, parts)
    return _read(spark, path, df.schema, parts)


def replace_parts(df: DataFrame, path: str, by: str, covered: list | None = None) -> None:
    """Make a next version in which ``df`` replaces the partitions it has rows for.

    ``covered`` lists further partition values that ``df`` speaks for: those without rows
    in it become empty. All other partitions stay as they are and are neither read nor written.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    _, _, parts = _version_file(spark, path, None)
    write = store_rows(df, path, by)
    emptied = {_part(by, v) for v in covered or []}
    parts = {p: w for p, w in parts.items() if p not in emptied} | _stored_parts(spark, path, write, by)
    publish(spark, path, df.schema, parts)
