"""Typed reads, checked loads and replacing writes of Parquet tables.

Input tables are plain Parquet folders. Published tables keep complete versions (see
``versions``); their default folder is a subfolder of the session's
``spark.sql.warehouse.dir``, which on a cluster is shared storage. Every write replaces:
reruns never accumulate rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrisk.schemas import FORECAST_RESPONSES, RAW_LOCATIONS, RAW_TASKS
from skyrisk.sources.versions import replace_all, replace_parts


class SchemaMismatch(ValueError):
    """A source's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """Default folder of a published table: ``<warehouse>/<name>``."""
    return f"{warehouse_dir(spark)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; set under the warehouse when unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; the session's own
    value always wins. Only a local session may go without: on a cluster a folder that
    executors don't share would lose data, so this fails there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    target = configured or f"{warehouse_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def materialize(df: DataFrame) -> DataFrame:
    """``df`` evaluated once, stored as compressed Parquet in the checkpoint folder and read back.

    Used before a result is read by several actions. The data survives executor loss. Spark
    knows the size of what it reads back, so small results are broadcast in later joins and
    the large side stays where it is; a checkpointed frame would be taken for a huge one.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint folder for one run's scratch data."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def replace_table(df: DataFrame, path: str, view_name: str | None = None) -> DataFrame:
    """Make ``df`` the next version of the table at ``path``; optionally publish it as a temp view.

    Until all rows are stored, readers keep the version before. Returns the new version.
    """
    out = replace_all(df, path)
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def write_partitions(df: DataFrame, path: str, by: str, covered: DataFrame | None = None) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for, in one step.

    ``covered`` lists values of the partition column that ``df`` speaks for: stored
    partitions among them without new rows are emptied.
    """
    values = None if covered is None else [r[0] for r in covered.select(by).distinct().collect()]
    replace_parts(df, path, by, values)


# -- schema checks -------------------------------------------------------------------

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "raw_tasks": RAW_TASKS,
    "raw_locations": RAW_LOCATIONS,
    "forecast_responses": FORECAST_RESPONSES,
}


def schema_problems(table_name: str, actual: T.StructType, declared: T.StructType) -> list[tuple]:
    """(table, column, problem, expected_type, actual_type) for each difference."""
    have = {f.name: f.dataType.simpleString() for f in actual.fields}
    want = {f.name: f.dataType.simpleString() for f in declared.fields}
    problems = []
    for name, expected in want.items():
        if name not in have:
            problems.append((table_name, name, "missing", expected, None))
        elif have[name] != expected:
            problems.append((table_name, name, "type", expected, have[name]))
    for name, actual_type in have.items():
        if name not in want:
            problems.append((table_name, name, "extra", None, actual_type))
    return problems


def require_columns(df: DataFrame, declared: T.StructType, table_name: str) -> DataFrame:
    """Fails unless every declared column exists with its type; extra columns are dropped."""
    problems = [p for p in schema_problems(table_name, df.schema, declared) if p[2] != "extra"]
    if problems:
        raise SchemaMismatch(f"{table_name}: {problems}")
    return df.select(*declared.fieldNames())


SCHEMA_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
    ]
)


def source_schema_check(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Missing, extra or mistyped columns of each raw table against its declared schema.

    Reads only the tables' schemas (file footers), never their rows.
    """
    rows: list[tuple] = []
    for name, df in tables.items():
        rows.extend(schema_problems(name, df.schema, DECLARED_SCHEMAS[name]))
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


# -- loads ----------------------------------------------------------------------------


def one_file_per_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """The first of ``files`` for each distinct Parquet schema among them.

    ``files`` are addresses as ``DataFrame.inputFiles`` gives them. Tasks read the files'
    footers. A file in storage that Arrow cannot open counts as a schema of its own.
    """

    def schemas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs, parquet

        def schema(file: str) -> str:
            try:
                storage, path = fs.FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
                with storage.open_input_file(path) as opened:
                    # The first line names the object, not the schema.
                    return str(parquet.read_metadata(opened).schema).split("\n", 1)[1]
            except (OSError, ValueError):
                return file

        for batch in batches:
            yield batch.assign(schema=batch["file"].map(schema))

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(max(1, min(len(files), spark.sparkContext.defaultParallelism * 4)))
    found = listed.mapInPandas(schemas, "file string, schema string").groupBy("schema").agg(F.min("file").alias("file"))
    return sorted(row["file"] for row in found.collect())


def load_raw_tasks(spark: SparkSession, paths: list[str], target: str) -> DataFrame:
    """Load task files into the raw tasks table at ``target``, replacing it.

    Every file is checked against the nine declared columns and types before anything
    is written; extra columns are ignored. Rows are kept as they came, repeats included,
    and several files are concatenated. Returns the loaded table.
    """
    # Spark takes a folder's schema from one file, so the others' are compared with the declared one as well.
    for file in one_file_per_schema(spark, [f for p in paths for f in spark.read.parquet(p).inputFiles()]):
        require_columns(spark.read.parquet(unquote(file)), RAW_TASKS, file)
    frames = [require_columns(spark.read.parquet(p), RAW_TASKS, p) for p in paths]
    combined = frames[0]
    for f in frames[1:]:
        combined = combined.unionByName(f)
    return replace_table(combined, target, view_name="raw_tasks")


def load_location_seed(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Load the headed locations CSV with declared types into ``target``, replacing it.

    Columns bind by header: a header whose names or order differ from the declared
    ones, or a non-numeric lat/lng, fails the load before the table is touched. An empty
    unquoted field is NULL; other strings are kept exactly, spaces included.
    """
    header = spark.read.option("header", True).option("escape", '"').csv(csv_path).columns
    if header != RAW_LOCATIONS.fieldNames():
        raise SchemaMismatch(f"{csv_path}: the header is {header}")
    seed = (
        spark.read.schema(RAW_LOCATIONS)
        .option("escape", '"')
        # A marker of its own for unquoted empty fields leaves quoted ones as empty strings.
        .option("nullValue", "\0")
        .option("emptyValue", "")
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .csv(csv_path)
    )
    return replace_table(seed, target, view_name="raw_locations")


def write_location_seed(locations: DataFrame, csv_path: str) -> None:
    """Write locations as a headed CSV that ``load_location_seed`` reads back exactly."""
    (
        locations.select(*RAW_LOCATIONS.fieldNames())
        .write.mode("overwrite")
        .option("escape", '"')
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(csv_path)
    )
