"""A quality classifier from trusted positives and unlabelled text.

Logistic regression that minimises the non-negative unbiased risk of positive-unlabelled
learning. With class prior p it weighs the loss of positives taken as positive by p, and
estimates the risk of negatives as the unlabelled loss minus p times the positives' own
loss as negatives. That estimate cannot truly be negative: a step that takes it below
zero fits noise and is halved until it is not. Every Newton step sums its
gradient and curvature over all rows on Spark; only those sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrisk.llm.common import text_function


@dataclass(frozen=True)
class QualityModel:
    names: list[str]
    centre: list[float]
    scale: list[float]
    weights: list[float]
    prior: float

    def score(self) -> Column:
        """Probability that a row is of good quality, as one JVM-side expression."""
        total = F.lit(float(self.weights[-1]))
        for name, centre, scale, weight in zip(self.names, self.centre, self.scale, self.weights):
            total = total + F.greatest(F.least((F.col(name) - centre) / scale, F.lit(CLIP)), F.lit(-CLIP)) * float(weight)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


#: Standardised values are held within this many deviations, so one odd text cannot steer a step.
CLIP = 8.0


def risk_sums(rows: DataFrame, names: list[str], centre: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> dict[int, np.ndarray]:
    """Per group (1 positive, 0 unlabelled): rows, loss as negative, gradient and curvature sums.

    Each task adds up its own rows; Spark adds up the tasks' sums entry by entry, so the
    driver receives a vector whose length depends on the number of statistics alone.
    """
    d = len(names) + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2 + 2 * d + d * d))
        for batch in batches:
            table = np.column_stack([batch.column(n).to_numpy(zero_copy_only=False) for n in names])
            x = np.column_stack([np.clip((table - centre) / scale, -CLIP, CLIP), np.ones(len(table))])
            positive = batch.column("positive").to_numpy(zero_copy_only=False)
            z = x @ weights
            p = 1 / (1 + np.exp(-z))
            for group in (0, 1):
                own = positive == group
                xs, ps = x[own], p[own]
                curve = (xs * (ps * (1 - ps))[:, None]).T @ xs
                sums[group] += np.concatenate([[own.sum(), np.logaddexp(0, z[own]).sum()], xs.sum(0), ps @ xs, curve.ravel()])
        index = np.arange(sums.size)
        yield pa.RecordBatch.from_pydict({"i": pa.array(index, pa.int64()), "v": pa.array(sums.ravel())})

    total = rows.mapInArrow(partial, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
    flat = np.zeros(2 * (2 + 2 * d + d * d))
    for r in total:
        flat[r["i"]] = r["v"]
    return dict(enumerate(flat.reshape(2, -1)))


def fit(rows: DataFrame, names: list[str], prior: float, steps: int = 12, ridge: float = 1e-3) -> QualityModel:
    """Fit on ``rows``: the columns ``names`` and ``positive`` (1 trusted, 0 unlabelled).

    Without positives or without unlabelled rows the model scores every text ``prior``.
    """
    moments = rows.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.avg, F.stddev_pop)]).first()
    centre = np.array([moments[f"avg_{n}"] or 0.0 for n in names])
    scale = np.array([max(moments[f"stddev_pop_{n}"] or 0.0, 1e-6) for n in names])
    d = len(names) + 1
    weights = allowed = np.append(np.zeros(d - 1), np.log(prior / (1 - prior)))
    penalty = ridge * np.append(np.ones(d - 1), 0)
    for _ in range(steps):
        sums = risk_sums(rows, names, centre, scale, weights)
        if not sums[0][0] or not sums[1][0]:
            break
        (u_loss, _, u_p, u_curve), (p_loss, p_x, _, _) = (
            (s[1], s[2 : 2 + d], s[2 + d : 2 + 2 * d], s[2 + 2 * d :].reshape(d, d)) for s in (sums[0] / sums[0][0], sums[1] / sums[1][0])
        )
        if u_loss - prior * p_loss < 0:
            weights = (weights + allowed) / 2
            continue
        allowed = weights
        # The positives' loss as negatives cancels out of the slope, as both losses differ by a linear term.
        step = np.linalg.solve(u_curve + np.diag(penalty + 1e-6), u_p - prior * p_x + penalty * weights)
        weights = weights - step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    weights = allowed
    return QualityModel(names, centre.tolist(), scale.tolist(), weights.tolist(), prior)


def estimated_prior(rows: DataFrame, score: Column, bins: int = 200, least: float = 0.5) -> float:
    """The greatest share of good texts that the unlabelled rows can hold.

    Whatever part of the scores one looks at, unlabelled texts have at least the prior times the
    trusted texts' share in it. The bound is read at the top scores that hold ``least`` or
    more of the trusted texts, where few bad ones blur it. One half without either group.
    """
    place = F.least(F.floor(score * bins), F.lit(bins - 1)).cast("int").alias("bin")
    counts = np.zeros((2, bins))
    for r in rows.groupBy("positive", place).count().collect():
        counts[r["positive"], r["bin"]] = r["count"]
    if not counts.sum(axis=1).all():
        return 0.5
    unlabelled, trusted = np.cumsum(counts[:, ::-1], axis=1) / counts.sum(axis=1, keepdims=True)
    bound = (unlabelled[trusted >= least] / trusted[trusted >= least]).min()
    return float(np.clip(bound, 0.02, 0.98))


#: Words are told apart by a hash with this many values.
WORD_BUCKETS = 1 << 16


def word_buckets(text: str) -> np.ndarray:
    words = text.lower().encode("utf-8", "replace").split()
    return np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_BUCKETS


def learn_words(texts: DataFrame) -> np.ndarray:
    """For each bucket of words, the log ratio of its share in trusted and in all texts.

    ``texts`` has ``text`` and ``trusted``. Each text weighs the same, whatever its length, and
    rare words say little. Tasks add up their own texts, so the shuffle and the driver get
    two numbers for each bucket and task at most.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, seen = np.zeros((2, WORD_BUCKETS)), np.zeros(2)
        for batch in batches:
            for text, trusted in zip(*batch.columns):
                if len(own := word_buckets(text.as_py() or "")):
                    share = np.bincount(own, minlength=WORD_BUCKETS) / len(own) if len(own) > 2000 else None
                    for group in (0, 1) if trusted.as_py() else (0,):
                        seen[group] += 1
                        if share is None:
                            np.add.at(sums[group], own, 1 / len(own))
                        else:
                            sums[group] += share
        for group in (0, 1):
            used = np.flatnonzero(sums[group])
            places, values = np.append(used, -1), np.append(sums[group][used], seen[group])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), group)), pa.array(places), pa.array(values)], ["group", "place", "value"])

    total = np.zeros((2, WORD_BUCKETS + 1))
    for r in texts.select("text", "trusted").mapInArrow(partial, "group long, place long, value double").groupBy("group", "place").agg(F.sum("value").alias("value")).collect():
        total[r["group"], r["place"]] = r["value"]
    if not total[:, -1].all():
        return np.zeros(WORD_BUCKETS)
    every, trusted = total[:, :-1] / total[:, -1:] + 1 / WORD_BUCKETS
    return np.round(np.log(trusted / every), 6)


def word_evidence(weights: np.ndarray, text: Column | str = "text") -> Column:
    """Struct with ``word_evidence``, the mean weight of a text's words; 0 for NULL and empty texts."""

    def make() -> Callable[[str], tuple]:
        def of(text: str) -> tuple:
            own = word_buckets(text)
            return (float(weights[own].mean()) if len(own) else 0.0,)

        return of

    return text_function(make, "word_evidence double")(text)
