"""The main text of web pages: markup first, then what the pages of a host have in common.

Menus, page headers and footers, sidebars, forms, notices, adverts, scripts and reader
comments are left out by element and by class name, and an ``article`` or ``main`` element
holds the text. The remaining words of all pages are concatenated for each host, and suffix
arrays of that stream show which runs of words repeat. A run on most pages of a host is
part of its template, such as a notice that no markup names, and goes from every page.
Articles of a host also quote each other, so what fewer pages share stays in an article.
On pages without one, any run shared by pages that otherwise differ is boilerplate.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyrisk.llm.common import stored, text_function

TOKEN = re.compile(r"""<!--.*?(?:(-->)|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+(?=>)|[^>]*)>|<[!?][^>]*>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is never text of the page. The first ones hold no markup of their own.
UNPARSED = frozenset("script style textarea title".split())
RAW = UNPARSED | frozenset("noscript template iframe svg object canvas audio video select annotation annotation-xml".split())
#: Elements around an article's text, not part of it.
ASIDE = frozenset("head nav footer aside form header menu dialog button fieldset".split())
#: Words in a class, id or role that mark such parts in any element.
MARKS = frozenset("""ad ads advert adverts advertisement banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb
breadcrumbs sidebar aside footer header masthead cookie cookies consent gdpr notice notices alert popup modal overlay newsletter
subscribe subscription signup login share sharing social related recommended comment comments disqus respond replies form search
widget copyright legal disclaimer pagination pager toolbar complementary contentinfo""".split())
#: Words that may stand beside them in one name. Any other word makes it a name of its own, as in ``notice-of-appeal``.
NEUTRAL = frozenset("""top bottom left right main primary secondary site page global left inner outer wrapper wrap container content box block
area section list item items links link bar buttons button icons group row col column panel slot unit text title posts post articles stories
media js the id wp g s reader user email sticky mobile desktop""".split())
#: Of these, the elements and words that may also wrap a whole page do not rule out an article inside.
WRAPPERS = frozenset("form fieldset".split())
APART = frozenset("""ad ads advert adverts advertisement sponsor sponsored promo promotion aside complementary related recommended
comment comments disqus respond replies""".split())
#: An article's own header holds its title.
TITLED = frozenset("header masthead".split())
#: Elements without content, and those that end an open paragraph.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong
sub sup time tt u var wbr mi mn mo ms mtext mrow msup msub msubsup mfrac msqrt mroot mstyle semantics""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
SPACE = re.compile(r"\s+")


def marked(attributes: str, marks: frozenset[str] = MARKS) -> bool:
    """Whether a class or other name is made of ``marks`` and words that say nothing beside them."""
    for value in NAMED.findall(attributes):
        for name in value.strip("\"'").split():
            words = {w.lower() for w in WORDS.findall(name)}
            if words & marks and words <= MARKS | NEUTRAL:
                return True
    return False


class Part(NamedTuple):
    """A part of the page that is left out: where its tag starts, the parts around it, and how many they are."""

    start: int
    around: Part | None
    depth: int
    #: Whether the page's article can never be inside.
    apart: bool


def page_text(html: str) -> tuple[str, str]:
    """(text of the article, undecided text); at most one of them is not empty.

    Character references are decoded, white space becomes single blanks and blocks are
    joined by one. A tag without its end, and a page cut off anywhere, close with what
    surrounds them. Where every article stands in a part that is left out, such as a form
    around the whole page, the parts around the least enclosed one count as text. The work
    grows in step with the page, however broken it is.
    """
    article, loose, around = parsed_page(html, frozenset())
    if article is None and around:
        kept = set()
        while around:
            kept.add(around.start)
            around = around.around
        article, loose, _ = parsed_page(html, frozenset(kept))
    return ("", loose) if article is None else (article, "")


def parsed_page(html: str, kept: frozenset[int]) -> tuple[str | None, str, Part | None]:
    """(text of the articles or None, text outside them, left-out parts around an article).

    Parts whose tag starts at a place in ``kept`` are not left out.
    """
    article: list[str] = []
    loose: list[str] = []
    opened: list[tuple[str, bool, Part | None]] = []  # element, inside an article, left-out part around
    still_open: Counter[str] = Counter()
    endless: set[str] = set()  # elements that no later tag ends
    inside, found, at = False, False, 0
    out: Part | None = None
    around: Part | None = None
    tags_end = html.rfind(">") + 1  # behind it, nothing can be a whole tag
    while at < len(html):
        tag = TOKEN.search(html, at, tags_end) if at < tags_end else None
        piece = html[at : tag.start() if tag else len(html)]
        if not tag:
            piece = piece.split("<!--", 1)[0]
        if piece and not out:
            (article if inside else loose).append(entities.unescape(piece))
        if not tag or (tag[0].startswith("<!--") and not tag[1]):
            break
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            article.append(" ")
            loose.append(" ")
        if tag[2]:
            while still_open[name]:
                closed, inside, out = opened.pop()
                still_open[closed] -= 1
                if closed == name:
                    break
        elif name in RAW:
            if name in endless or (tag[4].endswith("/") and name not in UNPARSED):
                continue
            if end := re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at, tags_end):
                at = end.end()
            elif name in UNPARSED:
                break
            else:
                endless.add(name)
        elif name not in VOID and not tag[4].endswith("/"):
            opened.append((name, inside, out))
            still_open[name] += 1
            if name in ("article", "main") or re.search(r"""role\s*=\s*["']?main\b""", tag[4]):
                inside = found = found or not out
                if out and not out.apart and (not around or out.depth < around.depth):
                    around = out
            elif not out and inside and (name == "header" or marked(tag[4], TITLED)):
                pass
            elif tag.start() not in kept and not (out and out.apart) and (name in ASIDE or name not in ("html", "body", *HEADINGS) and marked(tag[4])):
                out = Part(tag.start(), out, out.depth + 1 if out else 1, name in ASIDE - WRAPPERS or marked(tag[4], APART))
    text, rest = (SPACE.sub(" ", "".join(x)).strip() for x in (article, loose))
    return text if found else None, rest, around


def suffix_ranks(words: np.ndarray, length: int) -> np.ndarray:
    """The rank of every suffix of ``words`` by its first ``length`` words; equal beginnings share one.

    Each step doubles the depth: the ranks of two adjoining stretches order both together.
    """
    rank, depth = words.astype(np.int64), 1
    while depth < length:
        step = min(depth, length - depth)
        ahead = np.zeros_like(rank)
        ahead[:-step] = rank[step:] + 1
        rank = np.unique(rank * (ahead.max(initial=0) + 1) + ahead, return_inverse=True)[1]
        depth += step
    return rank


#: Words that one suffix array covers, besides those of its last page.
STRETCH = 1_000_000


def word_codes(text: str) -> Column:
    """The words of a text as hashes of two bytes, which are cheap to move. Different words may share one."""
    return F.transform(F.split(text, " "), lambda word: (F.hash(word) % 2**15).cast("short"))


def common_runs(length: int, fewest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from pages in order of ``host`` and ``row`` to the runs that may be on most pages of their host.

    The stream is cut into stretches with a suffix array each. A run on most pages of a
    host is on most of its pages in at least one stretch, so none is missed. A host inside
    a stretch is complete there and needs ``fewest`` pages; the first and last may go on outside.
    Runs are the packed codes of their words. Words that share a code can only add runs.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            stretch = np.cumsum(pc.list_value_length(batch["words"]).to_numpy(zero_copy_only=False), dtype=np.int64) // STRETCH
            for part in np.split(np.arange(len(stretch)), np.flatnonzero(np.diff(stretch)) + 1):
                rows = batch["row"].to_numpy()[part]
                pages = batch.take(pa.array(part[np.append(rows[:1] != last, rows[1:] != rows[:-1])]))
                last = rows[-1] if len(rows) else last
                found = runs_on_most(pages, length, fewest)
                yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in found], pa.string()), pa.array([r for _, r in found], pa.binary())], ["host", "run"])

    return of


def runs_on_most(pages: pa.RecordBatch, length: int, fewest: int) -> list[tuple[str, bytes]]:
    """(host, run) for each run of ``length`` words on most of the host's ``pages``; see ``common_runs``."""
    words = pages["words"].flatten().to_numpy()
    page = np.repeat(np.arange(len(pages)), pc.list_value_length(pages["words"]).to_numpy(zero_copy_only=False))
    at = np.flatnonzero(page[: max(0, len(page) - length + 1)] == page[length - 1 :])  # runs that end on their page
    if not len(at):
        return []
    host = pages["host"].dictionary_encode().indices.to_numpy().astype(np.int64)
    rank = suffix_ranks(np.unique(words, return_inverse=True)[1], length)[at]
    key = host[page[at]] * (rank.max() + 1) + rank
    order = np.argsort(key, kind="stable")  # the suffix arrays of the hosts, one after the other
    at, key = at[order], key[order]
    first = np.append(True, key[1:] != key[:-1])
    on_new_page = first | np.append(True, page[at[1:]] != page[at[:-1]])
    starts = np.flatnonzero(first)
    having = np.add.reduceat(on_new_page.astype(np.int64), starts)
    of = host[page[at[starts]]]
    total = np.bincount(host)[of]
    chosen = at[starts[(2 * having > total) & ((total >= fewest) | (of == 0) | (of == host[-1]))]]
    return [(pages["host"][page[i]].as_py(), words[i : i + length].tobytes()) for i in chosen.tolist()]


def runs_present(length: int) -> Callable[[pa.Array, pa.Array, pa.Array], pa.Array]:
    """A function from texts, their words' codes and packed runs to the runs that each text has, in words."""

    def present(text: str, codes: np.ndarray, runs: set[bytes]) -> list[str]:
        words, packed, size = text.split(" "), codes.tobytes(), codes.itemsize
        starts = (i for i in range(len(words) - length + 1) if packed[size * i : size * (i + length)] in runs)
        return sorted({" ".join(words[i : i + length]) for i in starts})

    def of(texts: pa.Array, codes: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([present(t.as_py(), c.values.to_numpy(), set(r.as_py())) for t, c, r in zip(texts, codes, runs)], pa.list_(pa.string()))

    return of


def outside(words: list[str], starts: list[int], length: int) -> list[str]:
    """The words that no run of ``length`` words from one of ``starts`` covers."""
    covered = np.zeros(len(words) + 1, np.int64)
    at = np.array(starts, np.int64)
    covered[at] += 1
    covered[at + length] -= 1
    return [w for w, c in zip(words, np.cumsum(covered).tolist()) if not c]


def without_runs(length: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """A function from texts and runs to the texts without these runs.

    A text made mostly of them stays whole, and so does one without ``runs``.
    """

    def cut(text: str, runs: set[str]) -> str:
        words = text.split(" ")
        own = outside(words, [i for i in range(len(words) - length + 1) if " ".join(words[i : i + length]) in runs], length)
        return " ".join(own) if 2 * len(own) >= len(words) else text

    def of(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([cut(t.as_py(), set(r.as_py())) if r.is_valid else t.as_py() for t, r in zip(texts, runs)], pa.string())

    return of


def without_template(pages: DataFrame, length: int, fewest: int) -> DataFrame:
    """``pages`` with ``text`` free of the runs of ``length`` words that are on most pages of their host.

    Suffix arrays over the pages of each host, side by side, propose such runs. They are
    then counted word for word on all pages of the host; pages with equal text count once. Hosts with
    fewer than ``fewest`` different pages have no template that could be told from chance.
    A page made mostly of such runs keeps them: then they are its text, as in a host full
    of slightly edited copies. ``pages``: ``row``, equal for equal texts of a host,
    ``host``, ``text`` and any other columns.
    """
    texts = pages.filter("text <> ''").select("host", "row", "text")
    hosts = texts.groupBy("host").agg(F.count_distinct("row").alias("pages")).filter(F.col("pages") >= fewest)
    stream = texts.select("host", "row", word_codes("text").alias("words")).repartitionByRange("host", "row").sortWithinPartitions("host", "row")
    proposed = stream.mapInArrow(common_runs(length, fewest), "host string, run binary").join(hosts, "host")
    proposed = stored(proposed.groupBy("host", "pages").agg(F.collect_set("run").alias("runs")), "proposed-runs")
    present = F.arrow_udf(runs_present(length), "array<string>")
    counted = texts.join(proposed, "host").select("host", "pages", "row", F.explode(present("text", word_codes("text"), "runs")).alias("run"))
    most = counted.groupBy("host", "pages", "run").agg(F.count_distinct("row").alias("having")).filter("2 * having > pages")
    template = stored(most.groupBy("host").agg(F.collect_set("run").alias("runs")), "host-templates")
    cut = F.arrow_udf(without_runs(length), "string")
    return pages.join(template, "host", "left").withColumn("text", cut("text", "runs")).drop("runs")


def suffixes(length: int) -> Callable[[str], tuple[list[int]]]:
    """A function from a text to the hashed first ``length`` words of each of its suffixes."""

    def of(text: str) -> tuple[list[int]]:
        words = np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "replace")) for w in text.split(" ")], np.uint64)
        n = max(0, len(words) - length + 1)
        code = np.zeros(n, np.uint64)
        for i in range(length):
            code = (code ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        return (code.view(np.int64).tolist(),)

    return of


def unique_runs(length: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """A function from texts and the starts of their repeated runs to the words outside such runs."""

    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.array([" ".join(outside(t.as_py().split(" "), at.as_py() or [], length)) for t, at in zip(texts, starts)], pa.string())

    return cut


def without_repeats(pages: DataFrame, length: int) -> DataFrame:
    """``pages`` with ``text`` cut down to the words that no run shared within their host covers.

    A run of ``length`` words or more repeats where suffixes of distinct pages agree on that
    many words. Suffixes are grouped by a hash of these words, and the first and last page
    of each group say whether the pages are distinct. Tasks reduce their own suffixes
    first, so a menu on every page of a large host stays cheap.

    Copies of a page share all their runs without any being boilerplate. A run therefore
    counts only if it is on two pages that each have ``length`` words or more that no
    other page has. ``pages``: ``row``, equal for equal texts of a host, ``host`` and ``text``.
    """
    starts = pages.select("row", "host", F.posexplode(text_function(lambda: suffixes(length), "codes array<long>")("text")["codes"]).alias("at", "suffix"))
    cut = F.arrow_udf(unique_runs(length), "string")

    def without_shared(witnesses: DataFrame) -> DataFrame:
        """``pages`` without the runs that two pages of ``witnesses`` share."""
        shared = witnesses.groupBy("host", "suffix").agg(F.min("row").alias("low"), F.max("row").alias("high")).filter("low < high").select("host", "suffix")
        hits = starts.join(shared, ["host", "suffix"]).groupBy("row").agg(F.collect_set("at").alias("hits"))
        return pages.join(hits, "row", "left").withColumn("text", cut("text", "hits")).drop("hits")

    distinct = without_shared(starts).filter(F.size(F.split("text", " ")) >= length).select("row").distinct()
    return without_shared(starts.join(stored(distinct, "distinct-pages"), "row", "left_semi"))


def extract_text(pages: DataFrame, shortest_run: int = 8, fewest_pages: int = 10) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of every page; empty if it has none.

    NULL html counts as an empty page. A NULL or odd url has the empty host. Equal
    texts of a host are one page to the search for boilerplate and are all returned. Runs of fewer than
    ``shortest_run`` words are never boilerplate by repetition alone, nor is anything in
    an article on a host with fewer than ``fewest_pages`` different pages.
    """
    read = text_function(lambda: page_text, "text string, undecided string")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    parsed = stored(pages.select("page_id", "url", host.alias("host"), read("html").alias("_page")).select("page_id", "url", "host", "_page.*"), "parsed-pages", compression="zstd")
    either = parsed.select("page_id", "url", "host", F.concat("text", "undecided").alias("text"), (F.col("undecided") != "").alias("undecided"))
    row = F.xxhash64("host", "text")
    remaining = without_template(either.withColumn("row", row), shortest_run, fewest_pages)
    undecided = stored(remaining.filter("undecided").select("page_id", "url", "host", "text").withColumn("row", row), "undecided")
    settled = remaining.filter("not undecided").select("page_id", "url", "text")
    return settled.union(without_repeats(undecided, shortest_run).select("page_id", "url", "text"))
