"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams in order. A document's own list is
compared with each profile by the out-of-place distance: how far each n-gram has moved,
with the greatest penalty for one that the profile lacks. The nearest profile wins.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyrisk.llm.common import text_function

#: Numbers of every kind, such as superscripts, fractions and Roman numerals, are word characters but no letters.
NUMBERS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not c.isalpha())
NOT_LETTER = re.compile(rf"[\W_{NUMBERS}]+")
#: Nearly all of them, found much faster; ``IS_NUMBER`` tells by code point whether any are left.
MOSTLY_NOT_LETTER = re.compile(r"[\W\d_]+")
IS_NUMBER = np.zeros(sys.maxunicode + 1, bool)
IS_NUMBER[[ord(c) for c in NUMBERS]] = True
LONGEST = 3
BITS = 21  # of a code point; three fit a 64-bit integer


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of one to three letters and their counts, in order of the packed value.

    Letters are lower-cased; whatever lies between words becomes one blank, which also
    marks word starts and ends. N-grams of blanks alone are left out.
    """
    plain = MOSTLY_NOT_LETTER.sub(" ", text.lower()).strip()
    if not plain.isascii() and IS_NUMBER[np.frombuffer(plain.encode("utf-32-le", "replace"), "<u4")].any():
        plain = NOT_LETTER.sub(" ", plain).strip()
    if not plain:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.frombuffer(f" {plain} ".encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    grams = [codes[codes != 32]]
    packed = codes
    for n in range(2, LONGEST + 1):
        packed = (packed[:-1] << BITS) | codes[n - 1 :]
        grams.append(packed)
    every = np.sort(np.concatenate(grams))
    starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    return every[starts], np.diff(np.append(starts, len(every)))


def top(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, by falling count and then packed value."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def fit_profiles(docs: DataFrame, size: int = 300, text: str = "text", lang: str = "lang") -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each non-NULL language over all ``docs``.

    Tasks count their own texts before the shuffle, so a language that holds most of the
    corpus reaches each reducer as one row per n-gram and task. The driver receives
    ``size`` integers per language.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            for language, one in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.setdefault(language, []).append(ngram_counts(one.as_py()))
            for language, parts in found.items():
                grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    totals = known.mapInArrow(partial, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {}
    for r in ranked.filter(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(r["lang"], []).append(r["gram"])
    return profiles


def classifier(profiles: dict[str, list[int]], size: int = 300) -> Callable[[str], tuple[str, float]]:
    """A function from a text to (language, score between 0 and 1)."""
    names = sorted(profiles)
    sorted_profiles = [(np.sort(p), np.argsort(p)) for p in (np.array(profiles[n], np.int64) for n in names)]

    def classify(text: str) -> tuple[str, float]:
        own = top(*ngram_counts(text), size)
        if not len(own) or not names:
            return "und", 0.0
        place = np.arange(len(own))
        near = np.empty(len(names))
        for i, (grams, ranks) in enumerate(sorted_profiles):
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            moved = np.where(grams[at] == own, np.minimum(np.abs(ranks[at] - place), size), size)
            near[i] = 1 - moved.sum() / (size * len(own))
        odds = np.exp(25 * (near - near.max()))
        best = int(near.argmax())
        return names[best], float(odds[best] / odds.sum())

    return classify


def language(profiles: dict[str, list[int]], text: Column | str = "text", size: int = 300) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text.

    A NULL text, a text without any letter and an empty set of profiles give ``und`` with
    score 0. On a tie the first language by name wins. The score is the winner's share
    of the closeness to all profiles.
    """
    return text_function(lambda: classifier(profiles, size), "lang_pred string, score double")(text)
