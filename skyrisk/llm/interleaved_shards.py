"""Shards that all hold the corpus's mixture of sources, by stratified interleaving.

Within each source, rows in seeded random order get a fractional rank from 0 up to 1.
Sorting the whole corpus by that rank interleaves the sources in proportion, so any
consecutive cut of it, and thus every shard, holds the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrisk.llm.ordering import running_total, seeded


def interleaved_shards(rows: DataFrame, shards: int = 24, seed: int = 17, key: str = "doc_id", source: str = "source") -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, from 0, without gaps).

    Row counts of any two shards differ by at most one. A NULL source is a source like any
    other. The order depends on the rows' values and the seed alone, so reruns agree; rows
    that are equal in every column may swap places. Fewer rows than shards leave shards
    empty. Columns of ``rows`` named ``shard`` or ``slot`` are replaced, others stay. Pass
    narrow rows: everything in them is shuffled.
    """
    kept = [f"`{c}`" for c in rows.columns if c.lower() not in ("shard", "slot")]
    row = [F.col(f"_row.{c}") for c in kept]
    mixed = rows.select(F.struct(*kept).alias("_row"), F.col(f"`{source}`").alias("_source"), seeded(seed, f"`{key}`", *kept).alias("_u"))
    ties = [F.hash(*row), *row]
    ranked = running_total(mixed, F.lit(1), "_rank", "_u", ties, "_source")
    fraction = ranked.withColumn("_fraction", (F.col("_rank") + F.col("_u")) / F.col("_rank_all"))
    placed = running_total(fraction, F.lit(1), "_place", "_fraction", ties)
    exact = placed.withColumn("shard", F.expr(f"cast(_place * {shards} div _place_all as int)"))
    first = F.expr(f"(shard * _place_all + {shards - 1}) div {shards}")
    return exact.withColumn("slot", F.col("_place") - first).select(*row, "shard", "slot")
