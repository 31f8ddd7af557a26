"""What the corpus operators share: per-text functions, stored intermediates, folds."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from skyrisk.sources.tables import fresh_subdir, read_table

#: A word is a run of anything but ASCII white space; ``bytes.split()`` cuts the same way.
WORD = r"[^\x20\x09-\x0D]+"


def text_function(make: Callable[[], Callable[[str], tuple]], schema: str) -> Callable[[Column | str], Column]:
    """A column function that maps each text to a struct of ``schema`` (DDL).

    ``make`` runs once per task and returns the function of one text, so a task can keep
    state. A NULL text counts as empty. Texts are decoded one at a time, which bounds a
    worker's memory by the Arrow batch and the longest text.
    """
    fields = T.StructType.fromDDL(schema)
    names = fields.fieldNames()
    kinds = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = make()
        for texts in batches:
            rows = [of(t.as_py() or "") for t in texts]
            columns = list(zip(*rows)) if rows else [[] for _ in kinds]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return F.arrow_udf(run, fields)


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Cuts the lineage: later reads neither recompute ``df`` nor depend on any executor.
    ``options`` go to the Parquet writer.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The documents table of a folder; only ``columns`` are read where given."""
    docs = read_table(spark, root, "documents")
    return docs.select(*columns) if columns else docs


def held_out(doc_id: Column | str) -> Column:
    """True for the fixed quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
