"""Quality rules learned as a decision list over text statistics.

Sequential covering: a rule is a conjunction of thresholds. It grows by the condition
with the highest information gain, is pruned on rows it did not grow on, and takes the
bad documents it covers out of the rows that the next rule learns from. The list comes
back as readable conditions and runs as one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, rows: np.ndarray, names: list[str]) -> np.ndarray:
        values = rows[:, names.index(self.statistic)]
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: np.ndarray, names: list[str]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows, names) for c in rule]) if rule else np.ones(len(rows), bool)


def grow(rows: np.ndarray, bad: np.ndarray, names: list[str], cuts: int = 64, longest: int = 4) -> Rule:
    """Add the condition of highest gain until only bad rows are covered or nothing gains."""
    rule: Rule = ()
    inside = np.ones(len(rows), bool)
    while len(rule) < longest and (bad & inside).any() and (~bad & inside).any():
        p0, n0 = (bad & inside).sum(), (~bad & inside).sum()
        best, gain = None, 1e-9
        for i, name in enumerate(names):
            values = rows[inside, i]
            points = np.unique(np.quantile(values, np.linspace(0, 1, cuts)))
            for cut in (points[1:] + points[:-1]) / 2:
                for above in (True, False):
                    hit = values > cut if above else values <= cut
                    p, n = (hit & bad[inside]).sum(), (hit & ~bad[inside]).sum()
                    if p and (g := p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0)))) > gain:
                        best, gain = Condition(name, above, float(cut)), g
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(rows, names)
    return rule


def prune(rule: Rule, rows: np.ndarray, bad: np.ndarray, names: list[str]) -> Rule:
    """The leading part of the rule that separates unseen rows best; the shortest on a tie."""

    def worth(part: Rule) -> float:
        hit = covered(part, rows, names)
        return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())


def learn_rules(rows: np.ndarray, bad: np.ndarray, names: list[str], precision: float = 0.9, fewest: int = 5, seed: int = 7) -> list[Rule]:
    """Ordered rules that pick out bad rows, each right on ``precision`` of unseen rows.

    Learning stops when the best next rule covers fewer than ``fewest`` bad rows or is
    less precise; without labelled bad rows the list is empty.
    """
    part = np.random.default_rng(seed).random(len(rows)) < 2 / 3
    rules: list[Rule] = []
    left = np.ones(len(rows), bool)
    while (bad & left).sum() >= fewest:
        growing, unseen = left & part, left & ~part
        rule = prune(grow(rows[growing], bad[growing], names), rows[unseen], bad[unseen], names)
        hit = covered(rule, rows, names)
        seen = hit & unseen
        if not rule or (hit & left & bad).sum() < fewest or (seen & bad).sum() < precision * max(1, seen.sum()):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(statistics: DataFrame, labels: DataFrame, names: list[str], max_labelled: int = 50_000, key: str = "doc_id") -> list[Rule]:
    """Learn rules from labelled statistics: ``labels`` has ``key`` and ``quality`` (0 or 1).

    At most about ``max_labelled`` labelled rows are used, chosen by a hash of the key, so
    the model fits in the driver's memory whatever the corpus holds. NULL labels are left out.
    A repeated key counts once, as bad if any of its labels says so. The rows are learned
    from in order of their key, so reruns find the same rules.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col("quality").isNotNull()).groupBy(key).agg(F.min("quality").alias("quality"))
    found = known.count()
    if found > max_labelled:
        known = known.filter(F.pmod(F.xxhash64(key), F.lit(found)) < max_labelled)
    single = statistics.join(known, key).groupBy(key).agg(F.min(F.struct(*names, "quality")).alias("_row"))
    sample = single.select(key, "_row.*").toPandas().sort_values(key)
    return learn_rules(sample[names].to_numpy(float), (sample["quality"] == 0).to_numpy(), names)


def verdict(rules: list[Rule]) -> Column:
    """The decision list as a conditional: false at the first rule that holds, else true."""
    decision = F
    for rule in rules:
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        decision = decision.when(holds, F.lit(False))
    return decision.otherwise(F.lit(True)) if rules else F.lit(True)
