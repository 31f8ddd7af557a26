"""Main text of made-up pages: what belongs to the article stays, however broken the page is."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from skyrisk.llm import html_text, queries
from tests.conftest import sf_dir


def test_captions_titles_formulas_and_telling_names_stay():
    kept = """<div class="entry-header"><h1>Title</h1></div><figure><img src=x><figcaption>Caption</figcaption></figure>
      <math><mi>E</mi><mo>=</mo><mi>m</mi><annotation encoding="tex">E=m</annotation></math>
      <p class="legal-history">Legal</p><section id="notice-of-appeal">Appeal</section><svg/>end"""
    dropped = """<div class="related-posts">no</div><div class="comments">no</div><div id='commentList'>no</div><p class="lead cookie-notice">no</p>
      <select><option>no</select><form>no</form><div class="ad top">no</div>"""
    assert html_text.page_text(f"<body><article>{dropped}{kept}{dropped}</article>") == ("Title Caption E=m Legal Appeal end", "")


@pytest.mark.parametrize("piece", ["<div <b ", "<div class=x>", "<nav>", "<form>", "</b><i>", "<svg>", "<a \"", "<!-- ", "<i '<b>x", "<article>"])
def test_broken_pages_take_time_in_step_with_their_length(piece):
    start = time.monotonic()
    html_text.page_text("<body><p>text" + piece * 100_000)
    assert time.monotonic() - start < 20


def test_cut_off_pages_keep_what_came_before():
    for end in ("", "<p", "<!-- cut", "<script>var x", "<style>p{", "<p title='x"):
        assert html_text.page_text(f"<article>one two {end}")[0].startswith("one two")
    assert html_text.page_text("<article>1 < 2 &amp; 3<!-- > --> 4</article>") == ("1 < 2 & 3 4", "")


def test_every_page_of_a_folder_has_its_articles_text(spark):
    """The sample pages hold each article's headline and paragraphs between simple tags."""
    root = sf_dir("0.01")
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    got = queries.main_text(spark, root).collect()
    assert len(got) == len(pages)
    for r in got:
        article = pages[r["page_id"]].split("<article>", 1)[1].split("</article>", 1)[0]
        words = " ".join(html_text.entities.unescape(x) for x in html_text.re.split(r"</?(?:h1|p|br)>|</?b>", article)).split()
        assert r["text"].split() == words and r["n_chars"] == len(r["text"])


def made_up(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))


def test_what_most_articles_of_a_host_share_is_its_template(spark):
    """Notices that no markup names go; quotations, copies, edited copies and small hosts keep every word."""
    notice, quote, edited = made_up(1, 12), made_up(2, 20), made_up(3, 60)
    own = {i: made_up(100 + i, 40) for i in range(60)}
    page = "<body><nav>Menu</nav><article><h1>{}</h1><p>{}</p><p>{}</p></article>"
    rows, want = [], {}

    def add(host, title, text, end, kept):
        want[len(rows)] = kept
        rows.append((len(rows), f"http://{host}/{len(rows)}", page.format(title, text, end)))

    for i in range(30):
        end = notice if i % 5 else quote
        add("large.example", "Title", own[i], end, f"Title {own[i]}" + ("" if i % 5 else f" {quote}"))
    for _ in range(80):  # copies of one page do not make its words a template
        add("large.example", "Title", own[0], quote, f"Title {own[0]} {quote}")
    for i in range(9):
        add("small.example", "Title", own[30 + i], notice, f"Title {own[30 + i]} {notice}")
    for i in range(12):
        add("edited.example", f"Part {i}", edited, "end", f"Part {i} {edited} end")
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)
    assert {r["page_id"]: r["text"] for r in html_text.extract_text(table).collect()} == want


def test_suffix_arrays_find_every_run_on_most_pages():
    """Equal to counting all runs, however the stream of pages is cut."""
    draw = random.Random(5)
    pages = sorted((f"h{draw.randrange(3)}", i, [draw.randrange(-1, 2) for _ in range(draw.randrange(1, 14))]) for i in range(60))
    kind = pa.schema({"host": pa.string(), "row": pa.int64(), "words": pa.list_(pa.int16())})
    batch = pa.RecordBatch.from_pylist([dict(zip(kind.names, p)) for p in pages], kind)
    for length in (1, 3, 4, 7):
        most = set()
        for host in {h for h, _, _ in pages}:
            texts = [w for h, _, w in pages if h == host]
            runs = [{tuple(w[i : i + length]) for i in range(len(w) - length + 1)} for w in texts]
            most |= {(host, r) for r in set().union(*runs) if 2 * sum(r in x for x in runs) > len(texts)}

        def found(*batches):
            rows = (r for b in html_text.common_runs(length, fewest=1)(iter(batches)) for r in b.to_pylist())
            return {(r["host"], tuple(np.frombuffer(r["run"], np.int16).tolist())) for r in rows}

        assert found(batch) == most
        assert found(batch.slice(0, 13), batch.slice(13, 1), batch.slice(14)) >= most
