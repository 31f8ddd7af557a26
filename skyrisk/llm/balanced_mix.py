"""Mixing sources to target weights by entropy balancing.

Among all document rates that give each source its target of words, and texts of each
length their share of the corpus, entropy balancing picks those that stray least from
equal rates. A document's rate is then the exponential of two multipliers' sum, one for
its source and one for its length, cut off at the most copies allowed. A source's
multiplier follows at once from those of the lengths, and these solve a small convex
problem. Each Newton step for it sums gradient and curvature over all sources on Spark.
Rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrisk.llm.common import WORD, stored
from skyrisk.llm.ordering import running_total, seeded

#: A document is taken at most this often, and a source's target stops at so many times its size.
MOST_COPIES = 3
#: Classes of text length: under 4 words, under 16 and so on; the last holds all longer texts.
LENGTHS = 8
#: How far lengths may miss their share where sources leave no choice: this part of all words for each unit of multiplier.
SLACK = 0.01


def words(text: str = "text") -> Column:
    """Number of words in each text; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def length_class(size: str = "size") -> Column:
    """The class of each text's length, from 0."""
    return sum((F.coalesce((F.col(size) >= 4**k).cast("int"), F.lit(0)) for k in range(1, LENGTHS)), F.lit(0))


def source_targets(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, NULL last, get ``weights`` in turn and share the whole
    size by weight. A target stops at ``most`` times its source's size; what lies above is
    shared again among the others until none is above. Sources of size 0 get target 0.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    table = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    # The targets are min(limit, weight * level). Taken by rising limit per weight, sources stop one after another.
    by_stop = every.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    table = table.withColumns({
        "all": F.sum("source_size").over(every),
        "stopped": F.coalesce(F.sum("limit").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "open": F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing)),
    })
    level = (F.col("all") - F.col("stopped")) / F.col("open")
    # The level is the one at which the next source no longer stops.
    table = table.withColumn("level", F.min(F.when(F.col("limit") >= F.col("weight") * level, F.struct(F.col("stopped").alias("s"), level.alias("level")))).over(every)["level"])
    return table.select("source", "source_size", F.coalesce(F.least("limit", F.col("weight") * F.col("level")), F.lit(0.0)).alias("target"))


def source_rates(sizes: np.ndarray, targets: np.ndarray, tilts: np.ndarray, most: float = MOST_COPIES) -> np.ndarray:
    """Rates by source and length: ``exp(tilt)`` times each source's own factor, at most ``most``.

    ``sizes`` has a row of words by length for each source. The factor is the one with
    which a source's words make up its target.
    """
    falling = np.argsort(-tilts, kind="stable")
    own, tilted = sizes[:, falling], np.exp(tilts[falling])
    # With the j most tilted lengths at the limit, the others must make up what is left.
    at_limit = np.cumsum(own, axis=1) - own
    others = np.cumsum((own * tilted)[:, ::-1], axis=1)[:, ::-1]
    left = targets[:, None] - most * at_limit
    factors = np.divide(left, others, out=np.full(own.shape, np.inf), where=others > 0)
    fits = factors * tilted <= most * (1 + 1e-12)
    factor = np.where(fits.any(axis=1), factors[np.arange(len(own)), fits.argmax(axis=1)], np.inf)
    factor[targets <= 0] = 0.0
    return np.minimum(factor[:, None] * np.exp(tilts), most)


def taken_words(sizes: np.ndarray, targets: np.ndarray, tilts: np.ndarray) -> np.ndarray:
    """Words taken by length and, below them, their derivatives by ``tilts``, summed over the sources given."""
    rates = source_rates(sizes, targets, tilts)
    free = sizes * rates * (rates < MOST_COPIES)
    part = free / np.maximum(free.sum(axis=1, keepdims=True), 1e-300)
    return np.vstack([(sizes * rates).sum(axis=0), np.diag(free.sum(axis=0)) - free.T @ part])


def solve(taken: Callable[[np.ndarray], np.ndarray], shares: np.ndarray, slack: float, tolerance: float = 1e-5, most_steps: int = 40) -> np.ndarray:
    """The tilts at which ``taken``, as parts of all words, gives ``shares``, by Newton steps.

    A step that does not bring the parts nearer is halved.
    """
    best, nearest, step = np.zeros(len(shares)), np.inf, np.zeros(len(shares))
    for _ in range(most_steps):
        tilts = best + step
        found, *curvature = taken(tilts)
        missed = shares - found - slack * tilts
        if np.linalg.norm(missed) < nearest:
            best, nearest = tilts, np.linalg.norm(missed)
            step = np.linalg.lstsq(np.array(curvature) + slack * np.eye(len(shares)), missed, rcond=1e-10)[0]
            step = step / max(1.0, np.abs(step).max())
        else:
            step = step / 2
        if nearest < tolerance or np.abs(step).max() < tolerance:
            break
    return best


def balance(sources: DataFrame, slack: float = SLACK) -> np.ndarray:
    """The multiplier of each length with which the mix keeps the lengths' shares of all words.

    ``sources`` has a row for each source: ``sizes``, its words by length, and ``target``.
    Where the targets leave no such mix, they miss by ``slack`` of all words for each unit of
    multiplier, so there is always one solution. Only sums over all sources, whose number
    depends on ``LENGTHS`` alone, reach the driver.
    """
    totals = sources.agg(F.sum("target"), *[F.sum(F.col("sizes")[k]) for k in range(LENGTHS)]).first()
    if not totals[0]:
        return np.zeros(LENGTHS)
    shares = np.array(totals[1:]) / sum(totals[1:])

    def taken(tilts: np.ndarray) -> np.ndarray:
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    found = taken_words(np.stack(batch["sizes"].to_numpy()), batch["target"].to_numpy(), tilts)
                    yield pd.DataFrame({"place": np.arange(found.size), "value": found.ravel()})

        rows = sources.select("sizes", "target").mapInPandas(sums, "place long, value double")
        found = np.zeros((LENGTHS + 1) * LENGTHS)
        for row in rows.groupBy("place").agg(F.sum("value").alias("value")).collect():
            found[row["place"]] = row["value"] / totals[0]
        return found.reshape(LENGTHS + 1, LENGTHS)

    # Sums may differ in their last digits from run to run; the mix must not.
    return np.round(solve(taken, shares, slack), 5)


def asked(documents: DataFrame, seed: int) -> DataFrame:
    """``documents`` with ``_whole`` copies and ``_u``, their place from 0 up to 1 among those asked for one more.

    Needs the source's ``_rates``. The part of a rate above ``_whole`` is the chance to stand in
    the first half, so places up to about one half make up the rates; NULL where that part is 0.
    """
    rate = F.get("_rates", length_class())
    drawn = documents.withColumns({"_whole": F.floor(rate + 1e-6), "_part": rate - F.floor(rate + 1e-6), "_drawn": seeded(seed, "doc_id", "source", "size")})
    first = F.col("_drawn") < F.col("_part")
    place = F.when(first, F.col("_drawn") / F.col("_part") / 2).otherwise(0.5 + (F.col("_drawn") - F.col("_part")) / (1 - F.col("_part")) / 2)
    return drawn.withColumn("_u", F.when(F.col("_part") > 0, F.least(place, F.lit(1 - 2.0**-53)))).drop("_part", "_drawn")


def mixing_plan(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), seed: int = 29) -> DataFrame:
    """How to take each source's documents: one row for each ``source``.

    ``documents`` has ``doc_id``, ``source`` and ``size``. The plan adds ``source_size``,
    ``target``, ``rates`` by length and ``more_to``: documents placed up to there in seeded
    random order get one more copy than the whole part of their rate. The place is where
    their sizes make up the target's rest, so a target is missed by less than one document.
    """
    documents = stored(documents.select("doc_id", "source", "size"), "sizes")
    by_length = F.array(*[F.sum(F.when(length_class() == k, F.col("size")).otherwise(0)).cast("double") for k in range(LENGTHS)])
    sizes = stored(documents.groupBy("source").agg(F.sum("size").alias("size"), by_length.alias("sizes")), "source-sizes")
    targets = source_targets(sizes, weights).withColumnRenamed("source", "_source")
    sources = stored(sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select("source", "source_size", "target", "sizes"), "targets")
    tilts = balance(sources)

    def with_rates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rates = source_rates(np.stack(batch["sizes"].to_numpy()), batch["target"].to_numpy(), tilts)
                yield batch.drop(columns="sizes").assign(rates=list(rates))

    plan = stored(sources.mapInPandas(with_rates, "source string, source_size long, target double, rates array<double>"), "rates")
    own = plan.select(F.col("source").alias("_source"), F.col("rates").alias("_rates"), "target")
    placed = asked(documents.join(own, F.col("source").eqNullSafe(F.col("_source"))), seed)
    whole = placed.groupBy("_source").agg(F.sum(F.col("_whole") * F.col("size")).alias("_sure"))
    order = running_total(placed.filter("_u is not null").drop("_rates", "_source"), F.col("size"), "_before", "_u", ["doc_id", "size"], "source")
    more = order.join(whole, F.col("source").eqNullSafe(F.col("_source"))).filter(F.col("_before") + F.col("size") / 2 <= F.col("target") - F.col("_sure"))
    last = more.groupBy("_source").agg(F.max("_u").alias("more_to"))
    return stored(plan.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select("source", "source_size", "target", "rates", F.coalesce("more_to", F.lit(-1.0)).alias("more_to")), "mix")


def with_copies(documents: DataFrame, plan: DataFrame, seed: int = 29) -> DataFrame:
    """``documents`` with the plan's ``source_size`` and ``target`` and their own ``copies``.

    Needs ``doc_id``, ``source`` and ``size`` as the plan saw them; columns named like the
    added ones are replaced. The plan has a row for each source, so Spark broadcasts it
    while it is small and wide documents stay where they are. NULL is a source like any
    other, texts of size 0 are taken like the shortest ones of their source, equal rows are
    taken equally often, and reruns agree.
    """
    own = plan.select(F.col("source").alias("_source"), "source_size", "target", F.col("rates").alias("_rates"), "more_to")
    placed = asked(documents.drop("source_size", "target", "copies").join(own, F.col("source").eqNullSafe(F.col("_source"))), seed)
    copies = F.col("_whole") + F.coalesce((F.col("_u") <= F.col("more_to")).cast("int"), F.lit(0))
    return placed.withColumn("copies", F.least(copies, F.lit(MOST_COPIES)).cast("int")).drop("_u", "_source", "_whole", "_rates", "more_to")
