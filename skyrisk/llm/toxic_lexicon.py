"""Toxicity scores from a weighted lexicon of word beginnings, matched by Aho-Corasick.

Texts are folded first: case, accents, look-alike letters and digits written for letters
all count as the plain letter, so a disguised word matches too. The lexicon is learned from
labelled texts: word beginnings that are much more frequent in toxic texts than in others,
each weighted by the logarithm of that ratio, with the words and two-word phrases in which
a listed beginning has proved harmless as exceptions. A text's score follows from the
weights it gathers per word and in all.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrisk.llm.common import stored, text_function

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs written for letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "ı": "i", "ł": "l", "ø": "o",
}
#: Marks left by decomposed letters, and characters that take no space.
INVISIBLE = [*range(0x300, 0x370), 0xAD, *range(0x200B, 0x2010), 0x2060, 0xFEFF]
FOLD = str.maketrans(LOOKALIKES | {chr(c): None for c in INVISIBLE})
FOLDED_WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    if text.isascii():
        return text.lower().translate(FOLD)
    return unicodedata.normalize("NFKD", text).lower().translate(FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, and folded words or two-word phrases that are harmless."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    #: Intercept, and the parts that weight per word and weight in all have in the score.
    scale: tuple[float, float, float] = (-4.0, 4.0, 1.0)


def matched_words(automaton: ahocorasick.Automaton, text: str) -> list[tuple[str, str, str, float]]:
    """(word before, word, word after, weight) for each word of a folded text that begins like an entry."""
    found: dict[int, float] = {}
    for end, (length, weight) in automaton.iter(text):
        start = end - length + 1
        if start == 0 or not text[start - 1].isalnum():
            found[start] = max(weight, found.get(start, weight))
    out = []
    for start, weight in found.items():
        word = FOLDED_WORD.match(text, start)
        after = FOLDED_WORD.search(text, word.end(), word.end() + 64)
        before = FOLDED_WORD.findall(text, max(0, start - 64), start)
        out.append((before[-1] if before else "", word.group(), after.group() if after else "", weight))
    return out


def automaton_of(weights: dict[str, float]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for stem, weight in weights.items():
        automaton.add_word(stem, (len(stem), weight))
    automaton.make_automaton()
    return automaton


def lexicon_hits(lexicon: Lexicon) -> Callable[[Column | str], Column]:
    """Column function of a text: ``weight`` it gathers in all, ``per_word`` and number of ``hits``."""

    def make() -> Callable[[str], tuple]:
        automaton = automaton_of(lexicon.weights)

        def of(text: str) -> tuple:
            if not lexicon.weights:
                return 0.0, 0.0, 0
            harmless = lexicon.exceptions
            weights = [
                weight for before, word, after, weight in matched_words(automaton, fold(text))
                if word not in harmless and f"{before} {word}" not in harmless and f"{word} {after}" not in harmless
            ]
            return sum(weights), sum(weights) / max(1, len(text.split())), len(weights)

        return of

    return text_function(make, "weight double, per_word double, hits int")


def word_beginnings(labelled: DataFrame, lengths: tuple[int, int]) -> DataFrame:
    """Each folded word beginning with its mean share of the words of toxic and of other texts."""

    def make() -> Callable[[str], tuple]:
        return lambda text: (FOLDED_WORD.findall(fold(text)),)

    words = labelled.select("label", text_function(make, "words array<string>")("text")["words"].alias("words"))
    share = 1 / F.size("words")
    one = words.select("label", share.alias("share"), F.explode("words").alias("word"))
    by_word = one.groupBy("word").agg(
        *[F.sum(F.when(F.col("label") == y, F.col("share")).otherwise(0.0)).alias(name) for y, name in ((1, "toxic"), (0, "other"))],
        F.count_if(F.col("label") == 1).alias("seen"),
    )
    low, high = lengths
    cut = F.transform(F.sequence(F.lit(low), F.least(F.lit(high), F.char_length("word"))), lambda n: F.left("word", n))
    stems = by_word.filter(F.char_length("word") >= low).select(F.explode(cut).alias("stem"), "toxic", "other", "seen")
    return stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"), F.sum("seen").alias("seen"))


def choose_stems(candidates: list[tuple[str, float, float]], size: int) -> dict[str, float]:
    """Of (stem, gain, weight), the strongest ones of which none begins like another.

    Where a longer beginning gains nearly as much as a shorter one, the longer is listed.
    """
    chosen: dict[str, float] = {}
    taken: list[str] = []
    for stem, gain, _ in sorted(candidates, key=lambda c: (-c[1], c[0])):
        if len(chosen) >= size:
            break
        if any(stem.startswith(t) or t.startswith(stem) for t in taken):
            continue
        longer = [c for c in candidates if c[0].startswith(stem) and c[1] >= 0.95 * gain]
        best = max(longer, key=lambda c: (len(c[0]), c[1], c[0]))
        chosen[best[0]] = best[2]
        taken.append(stem)
    return chosen


def fit_lexicon(
    labelled: DataFrame, size: int = 300, min_ratio: float = 8.0, min_seen: int = 8, lengths: tuple[int, int] = (3, 10), candidates: int = 3000
) -> Lexicon:
    """Learn a lexicon from ``text`` and ``label`` (1 toxic, 0 not); others are ignored.

    At most ``size`` entries are kept of the ``candidates`` strongest word beginnings that
    occur ``min_seen`` times in toxic texts, ``min_ratio`` times as often as in others.
    Without texts of both labels the lexicon is empty and scores every text 0.
    """
    labelled = stored(labelled.filter("label in (0, 1)").select("text", "label"), "labelled-texts")
    texts = dict.fromkeys((0, 1), 0) | {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not all(texts.values()):
        return Lexicon({})
    smooth = 1e-5
    ratio = (F.col("toxic") / texts[1] + smooth) / (F.col("other") / texts[0] + smooth)
    strong = word_beginnings(labelled, lengths).withColumn("ratio", ratio).filter((F.col("ratio") >= min_ratio) & (F.col("seen") >= min_seen))
    gain = F.col("toxic") * F.log("ratio")
    top = strong.select("stem", gain.alias("gain"), F.log("ratio").alias("weight")).orderBy(F.desc("gain"), "stem").limit(candidates).collect()
    weights = choose_stems([tuple(r) for r in top], size)
    lexicon = Lexicon(weights, harmless_phrases(labelled, weights, candidates))
    return Lexicon(weights, lexicon.exceptions, fit_scale(labelled, lexicon))


def harmless_phrases(labelled: DataFrame, weights: dict[str, float], most: int, min_texts: int = 5) -> frozenset[str]:
    """Matched words, alone or with a neighbour, found in ``min_texts`` harmless texts and no toxic one."""

    def make() -> Callable[[str], tuple]:
        automaton = automaton_of(weights)

        def of(text: str) -> tuple:
            phrases = set()
            for before, word, after, _ in matched_words(automaton, fold(text)) if weights else []:
                phrases |= {word, *([f"{before} {word}"] if before else []), *([f"{word} {after}"] if after else [])}
            return (sorted(phrases),)

        return of

    phrases = labelled.select("label", F.explode(text_function(make, "found array<string>")("text")["found"]).alias("phrase"))
    counts = phrases.groupBy("phrase").agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
    found = counts.filter((F.col("toxic") == 0) & (F.col("texts") >= min_texts)).orderBy(F.desc("texts"), "phrase").limit(most)
    return frozenset(r["phrase"] for r in found.collect())


def strengths(hits: Column) -> list[Column]:
    return [F.log1p(hits["per_word"] * 100), F.log1p(hits["weight"])]


def fit_scale(labelled: DataFrame, lexicon: Lexicon) -> tuple[float, float, float]:
    """How the two strengths of a text add up to the logarithm of its odds to be toxic."""
    found = labelled.select(F.col("label").cast("double").alias("label"), lexicon_hits(lexicon)("text").alias("hits"))
    rows = found.select("label", *[s.alias(n) for s, n in zip(strengths(F.col("hits")), ("dense", "total"))])
    fitted = LogisticRegression(regParam=1e-3).fit(VectorAssembler(inputCols=["dense", "total"], outputCol="features").transform(rows))
    return float(fitted.intercept), *[max(0.0, float(c)) for c in fitted.coefficients]


def toxicity(lexicon: Lexicon, text: Column | str = "text") -> Column:
    """Struct of ``score`` (0 to 1, higher is likelier toxic) and ``hits``; NULL and empty texts have no hits."""
    base, dense, total = lexicon.scale

    def score(hits: Column) -> Column:
        parts = strengths(hits)
        return 1 / (1 + F.exp(-(base + dense * parts[0] + total * parts[1])))

    found = F.transform(F.array(lexicon_hits(lexicon)(text)), lambda h: F.struct(score(h).alias("score"), h["hits"].alias("hits")))
    return found[0] if lexicon.weights else F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("hits"))
