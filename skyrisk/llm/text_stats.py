"""Counts over a whole text that quality rules and the quality classifier build on."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyrisk.llm.common import text_function

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_letters long, n_upper long, n_digits long, n_stops long, n_distinct_words long"


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more, first finds included."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows = (windows ^ codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows)
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[same], order[same + 1]]))
    covered[starts] += 1
    covered[starts + width] -= 1
    return int((np.cumsum(covered) > 0).sum())


def character_classes() -> np.ndarray:
    """By code point: 0 other, 1 letter, 2 upper-case letter, 3 ASCII digit, 4 sentence mark, 5 symbol, 6 white space."""
    classes = np.array([2 if c.isupper() else 1 if c.isalpha() else 0 for c in map(chr, range(sys.maxunicode + 1))], np.int8)
    for value, characters in ((3, "0123456789"), (4, ".!?"), (5, SYMBOLS), (6, SPACES)):
        classes[[ord(c) for c in characters]] = value
    return classes


def counter() -> Callable[[str], tuple]:
    """A function from a text to the counts named in ``COUNTS``, in that order."""
    classes = character_classes()

    def count(text: str) -> tuple:
        words = text.encode("utf-8", "replace").split()
        lines = [x for x in text.split("\n") if x.strip(SPACES)]
        kinds = np.bincount(classes[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")], minlength=7).tolist()
        return (
            len(words),
            len(text) - kinds[6],
            kinds[5],
            len(lines) - len(set(lines)),
            repeated_words(words),
            kinds[1] + kinds[2],
            kinds[2],
            kinds[3],
            kinds[4],
            len(set(words)),
        )

    return count


def text_counts(text: Column | str) -> Column:
    """A struct of counts for each whole text; NULL counts as empty, with every count zero.

    ``n_words``: runs without ASCII white space. ``word_chars``: code points in them.
    ``n_symbols``: characters of ``#*$%&|<>``. ``n_dup_lines``: lines with a word that
    equal an earlier line. ``n_repeat_words``: words in a three-word window that the text
    holds twice or more. Then letters, upper-case letters, digits, sentence
    marks and distinct words.
    """
    return text_function(counter, COUNTS)(text)


def share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


#: Ratios that compare texts of any length, by name.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "stop_share": ("n_stops", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "dup_lines": ("n_dup_lines", "n_words"),
}
